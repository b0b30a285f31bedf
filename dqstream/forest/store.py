"""Model persistence, backed by two Parquet tables in one folder."""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dqstream import folders
from dqstream.errors import ModelNotFoundError
from dqstream.forest.model import Forest
from dqstream.schemas import Columns
from dqstream.session import run_concurrently
from dqstream.sources.tables import read_parquet, table_path

MODELS = {
    "model_id": "bigint",
    "segment": "string",
    "saved_at": "timestamp",
    "features": "array<string>",
    "segment_by": "string",
    "n_trees": "int",
    "sample_size": "int",
    "score_threshold": "double",
}
NODES = {
    "model_id": "bigint",
    "segment": "string",
    "tree_no": "bigint",
    "node_no": "bigint",
    "is_leaf": "boolean",
    "feature_no": "int",
    "split_value": "double",
    "n_samples": "int",
}

# Tables without these columns hold unsegmented models with amount as the only feature.
_DEFAULTS = {"segment": "''", "features": "array('amount')", "feature_no": "0"}
_ID_PREFIX = "model_id="


class _ModelTable:
    """The models or nodes table, partitioned by ``model_id``.

    Partition directories cannot be added to an existing unpartitioned table. In that case, new
    models are written to a sibling folder and the two locations are unioned on read.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, columns: Columns):
        self._spark, self._columns = spark, columns
        self._paths = [table_path(folder, name), table_path(folder, f"{name}_added")]

    def stamp(self) -> list:
        return [folders.stamp(self._spark, path) for path in self._paths]

    def read(self) -> DataFrame:
        existing = [[path] for path in self._paths if folders.exists(self._spark, path)]
        dfs = (
            read_parquet(self._spark, self._columns, *paths)
            for paths in existing or [[]]
        )
        return reduce(DataFrame.union, dfs).selectExpr(
            *(
                (
                    f"coalesce({name}, {_DEFAULTS[name]}) AS {name}"
                    if name in _DEFAULTS
                    else name
                )
                for name in self._columns
            )
        )

    def copy_to(self, other: "_ModelTable") -> None:
        for source, target in zip(self._paths, other._paths):
            if folders.exists(self._spark, source):
                df = self._spark.read.parquet(source)
                with folders.publishing(self._spark, *target.rsplit("/", 1)) as staging:
                    df.withColumn("model_id", df.model_id.cast("bigint")).write.parquet(
                        staging
                    )

    def highest_id(self) -> int:
        if self._is_plain():
            return self.read().agg(F.max("model_id")).first()[0] or 0
        partitions = folders.list_children(self._spark, self._paths[0], _ID_PREFIX)
        return max(
            (int(name.removeprefix(_ID_PREFIX)) for name in partitions), default=0
        )

    def publishing(self, model_id: int) -> AbstractContextManager[str]:
        base_path, added_path = self._paths
        parent = added_path if self._is_plain() else base_path
        return folders.publishing(self._spark, parent, f"{_ID_PREFIX}{model_id}")

    def _is_plain(self) -> bool:
        entries = folders.list_children(self._spark, self._paths[0])
        return any(not name.startswith((_ID_PREFIX, "_", ".")) for name in entries)


class ModelStore:
    """An append-only model store in ``folder``. A higher ``model_id`` is newer.

    A model's trees are published before its row in the models table, so a stream that watches the
    folder never reads a partially written model.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._models = _ModelTable(spark, folder, "forest_models", MODELS)
        self._nodes = _ModelTable(spark, folder, "forest_nodes", NODES)
        self._stamp: list | None = None

    def has_changed(self) -> bool:
        """Return True on the first call or if a model was saved since the last. Reads no table."""
        previous_stamp, self._stamp = self._stamp, self._models.stamp()
        return previous_stamp != self._stamp

    def newest(self, newer_than: int | None = None) -> Forest | None:
        """Return the latest model, or None if none exists or has an id above ``newer_than``."""
        return self._newest_where(
            "true" if newer_than is None else f"model_id > {newer_than}"
        )

    def load(self, model_id: int | None = None) -> Forest:
        """Load the model with the given id, defaulting to the latest."""
        model = (
            self.newest()
            if model_id is None
            else self._newest_where(f"model_id = {model_id}")
        )
        if model is None:
            label = "model" if model_id is None else f"model {model_id}"
            raise ModelNotFoundError(
                f"There is no saved {label} in {self.folder}; train one first"
            )
        return model

    def load_versions(self) -> Forest:
        """Load all unsegmented models whose only feature is ``amount``."""
        models = self._models.read()
        nodes = self._nodes.read()
        return Forest(
            models.filter("segment_by IS NULL AND features = array('amount')"), nodes
        )

    def save(self, forest: Forest, segment_by: str | None = None) -> int | None:
        """Save ``forest`` as the latest model and return its id, or None if nothing was fitted.

        ``segment_by`` is the column used to segment the forest.
        """
        if forest.models.isEmpty():
            return None
        # An interrupted save can leave orphaned trees with no model row; do not reuse their id.
        model_id = max(self._nodes.highest_id(), self._models.highest_id()) + 1
        metadata = forest.models.withColumns(
            {
                "saved_at": F.current_timestamp(),
                "features": F.lit(forest.features),
                "segment_by": F.lit(segment_by).cast("string"),
            }
        )
        with self._models.publishing(model_id) as models, self._nodes.publishing(
            model_id
        ) as nodes:
            run_concurrently(
                self.spark,
                [
                    lambda: forest.nodes.select(*NODES)
                    .drop("model_id")
                    .write.parquet(nodes),
                    lambda: metadata.select(*MODELS)
                    .drop("model_id")
                    .write.parquet(models),
                ],
            )
        return model_id

    def copy_to(self, folder: str) -> "ModelStore":
        """Copy all models, preserving their ids, to a folder that has no models yet."""
        target = ModelStore(self.spark, folder)
        self._nodes.copy_to(target._nodes)
        self._models.copy_to(target._models)
        return target

    def _newest_where(self, condition: str) -> Forest | None:
        models = self._models.read()
        row = (
            models.filter(condition)
            .drop("saved_at")
            .orderBy(F.desc("model_id"))
            .first()
        )
        if row is None:
            return None
        id_filter = f"model_id = {row.model_id}"
        nodes = self._nodes.read().filter(id_filter)
        return Forest(
            models.filter(id_filter), nodes, row.features, row.model_id, row.segment_by
        )
