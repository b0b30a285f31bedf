"""Range lookups implemented as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.operators.skew import broadcast_if_small


class RangeIndex:
    """A binned index that matches a number or timestamp to the range with ``lo <= value < hi``.

    ``ranges`` holds one or more series of ranges. Within a series, ranges do not overlap, a null
    bound means unbounded, and the last range has no upper bound. The domain is split into about as
    many cells as a series has ranges, and each range is replicated to the cells it overlaps. A
    lookup joins on the cell and compares a few bounds, whereas a plain range join compares all.
    """

    def __init__(self, ranges: DataFrame):
        n_ranges, self.n_series, low, high = ranges.selectExpr(
            "count(*)",
            "count_if(hi IS NULL)",
            f"min({_signed_log_scale('lo')})",
            f"max({_signed_log_scale('lo')})",
        ).first()
        self._last_cell = n_ranges // max(self.n_series, 1)
        self._origin = low or 0.0
        self._density = self._last_cell / max(high - low, 1e-9) if high != low else 1.0
        cells = F.sequence(
            self._cell("lo"), self._cell("coalesce(double(hi), double('Infinity'))")
        )
        ranges_by_cell = ranges.withColumn("_cell", F.explode(cells))
        self._listed = broadcast_if_small(ranges_by_cell, most_rows=2 * n_ranges)
        self._payload = [name for name in ranges.columns if name not in ("lo", "hi")]

    def attach(
        self, df: DataFrame, value_col: str, on: Sequence[str] = ()
    ) -> DataFrame:
        """Left join the attributes of the range containing ``value_col``; null and NaN never match.

        The ``on`` join keys select each row's series. Without them, a row appears once per series.
        """
        probe_value = f"probe.`{value_col}`"
        join_conditions = [
            f"{probe_value} IS NOT NULL AND NOT isnan(double({probe_value}))",
            f"(found.lo IS NULL OR found.lo <= {probe_value})",
            f"(found.hi IS NULL OR {probe_value} < found.hi)",
            *(f"probe.`{key}` = found.`{key}`" for key in ("_cell", *on)),
        ]
        probe_df = df.withColumn("_cell", self._cell(f"`{value_col}`")).alias("probe")
        return (
            probe_df.join(
                self._listed.alias("found"),
                F.expr(" AND ".join(join_conditions)),
                "left",
            )
            .select(
                "probe.*",
                *(f"found.{name}" for name in self._payload if name not in on),
            )
            .drop("_cell")
        )

    def _cell(self, value_sql: str) -> Column:
        position = (
            f"({_signed_log_scale(value_sql)} - {self._origin!r}D) * {self._density!r}D"
        )
        return F.expr(f"int(least(greatest({position}, 0D), {self._last_cell}D))")


def with_validity_periods(
    versions: DataFrame, valid_from_col: str, version_col: str
) -> DataFrame:
    """Add the validity period, ``lo`` to ``hi``, in which each version of a setting is current.

    Ties on start time go to the highest id. The unpartitioned window has only one row per version.
    """
    version_window = Window.orderBy(valid_from_col, version_col)
    periods = versions.withColumn("hi", F.lead(valid_from_col).over(version_window))
    return periods.withColumnRenamed(valid_from_col, "lo").filter(
        "hi IS NULL OR lo < hi"
    )


def _signed_log_scale(value_sql: str) -> str:
    # Use a log scale so that a few extreme bounds do not push all the others into one cell.
    return f"signum(double({value_sql})) * log1p(abs(double({value_sql})))"
