"""An index of known ids in Spark's state store.

The cost of scanning the id tables would grow with every stored id. A streaming aggregation holds
one entry per id, and in update mode it emits only the entries that a micro-batch touched, so lookup
cost depends only on the size of the micro-batch. The tables remain the source of truth: they seed
the state of every new checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.operators.merges import known_ids_from_batches
from dqstream.operators.parsing import parse_payloads

# Sentinel for any batch of an earlier micro-batch, when batch ids are only assigned in the sink.
_EARLIER_BATCH = -1


def with_known_ids(
    prepared_df: DataFrame, messages: DataFrame, seed_ids: DataFrame
) -> DataFrame:
    """Add a row to the ``prepared_df`` stream for each previously seen id in ``messages``.

    ``seed_ids`` is a stream of ``KNOWN_IDS_SCHEMA`` rows. The result must be written in update
    mode, and each of its micro-batches split with ``split_messages_and_known_ids``.
    """
    occurrences = known_ids_from_batches(parse_payloads(messages, ["transaction_id"]))
    # current_timestamp() is constant within a micro-batch and stays the same on replay.
    entries = occurrences.withColumn("seen_at", F.current_timestamp()).unionByName(
        seed_ids, allowMissingColumns=True
    )
    earlier_batch_expr = f"if(min(seen_at) < max(seen_at), {_EARLIER_BATCH}L, NULL)"
    repeated_ids = (
        entries.groupBy("transaction_id")
        .agg(
            F.expr("count(*) > 1 AND max(seen_at) IS NOT NULL AS repeated"),
            F.expr("bool_or(from_history) AS from_history"),
            F.expr(
                f"coalesce(min(first_batch_id), {earlier_batch_expr}) AS first_batch_id"
            ),
        )
        .filter("repeated")
        .select(
            F.struct("transaction_id", "from_history", "first_batch_id").alias("_known")
        )
    )
    return prepared_df.unionByName(repeated_ids, allowMissingColumns=True)


def has_known_ids(micro_batch: DataFrame) -> bool:
    """Return whether a micro-batch comes from ``with_known_ids``."""
    return "_known" in micro_batch.columns


def split_messages_and_known_ids(
    micro_batch: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Split a micro-batch into messages and the ids from ``with_known_ids`` (None if not used)."""
    if not has_known_ids(micro_batch):
        return micro_batch, None
    messages = micro_batch.filter("_known IS NULL").drop("_known")
    return messages, micro_batch.filter("_known IS NOT NULL").select("_known.*")
