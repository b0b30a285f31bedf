"""Two batch id markers stored in a stream's checkpoint, each encoded as a folder name."""

from pyspark.sql import SparkSession

from dqstream import folders
from dqstream.errors import BatchOrderError


def first_batch_id(spark: SparkSession, checkpoint: str, default: int) -> int:
    """Return the batch id of the checkpoint's first micro-batch, storing ``default`` if unset.

    Spark numbers micro-batches from 0 in every new checkpoint. With this offset, a replayed
    micro-batch keeps its original id, and a new checkpoint gets new ids.
    """
    folder = f"{checkpoint}/first_batch_id"
    if not folders.list_children(spark, folder):
        folders.create_folder(spark, f"{folder}/{default}")
    return int(folders.list_children(spark, folder)[0])


class BatchOrderValidator:
    """Checks that batch ids increase from one micro-batch to the next, including across restarts.

    Tables skip batches they already contain, so out-of-order messages would be silently lost.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._folder = f"{checkpoint}/reached"
        self._note = next(iter(folders.list_children(spark, self._folder)), None)

    def admit(self, epoch_id: int, first_id: int, last_id: int) -> None:
        """Record the last batch id of micro-batch ``epoch_id``, or raise if it is out of order."""
        marker = f"{epoch_id}_{last_id}"
        if self._note is None:
            folders.create_folder(self._spark, f"{self._folder}/{marker}")
        elif marker != self._note:
            previous_last_id = int(self._note.partition("_")[2])
            if first_id <= previous_last_id:
                raise BatchOrderError(
                    f"Messages of batch {first_id} came after batch {previous_last_id}"
                )
            folders.rename(
                self._spark, f"{self._folder}/{self._note}", f"{self._folder}/{marker}"
            )
        self._note = marker
