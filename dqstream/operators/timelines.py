"""Sessionization, idle period detection and correction matching based on arrival time.

To avoid sorting all messages for a key, messages are first aggregated into time buckets. Windows
run within one bucket or across buckets, so their size depends on time span, not message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqstream.functions.quality import COUNT_COLUMNS, sums
from dqstream.functions.times import to_micros, micros_between, time_bucket_index
from dqstream.operators.skew import SaltedJoin
from dqstream.schemas import MESSAGE_KEY

SESSIONS_SCHEMA = {
    "msg_key": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "n_messages": "bigint",
    "status_bits": "int",
}
ACTIVITY_SCHEMA = {
    "topic": "string",
    "msg_partition": "int",
    "first_at": "timestamp",
    "last_at": "timestamp",
}

_MATCH_BUCKET_DURATION = timedelta(seconds=10)


def sessionize_by_time_bucket(validated: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate messages into one session per key, batch and time bucket.

    Buckets are ``gap`` wide, so a session gap cannot occur within one.
    """
    statuses = ", ".join(f"'{status}'" for status in COUNT_COLUMNS)
    status_bit = f"shiftleft(1, int(array_position(array({statuses}), quality_status)))"
    return (
        validated.groupBy(
            "msg_key", "batch_id", time_bucket_index("msg_timestamp", gap)
        )
        .agg(
            F.expr("min(msg_timestamp) AS first_at"),
            F.expr("max(msg_timestamp) AS last_at"),
            F.expr("count(*) AS n_messages"),
            F.expr(f"bit_or({status_bit}) AS status_bits"),
        )
        .select(*SESSIONS_SCHEMA, "batch_id")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each key's sessions that are less than ``gap`` apart, keeping the latest batch ID."""
    window = Window.partitionBy("msg_key").orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", micros_between(previous_end, "first_at") >= to_micros(gap)
        )
        .withColumn("burst_no", F.count_if("after_gap").over(window))
        .groupBy("msg_key", "burst_no")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            *sums("n_messages"),
            F.expr("bit_or(status_bits) AS status_bits"),
            F.expr("max(batch_id) AS batch_id"),
        )
        .drop("burst_no")
    )


def drop_superseded_sessions(sessions: DataFrame) -> DataFrame:
    """Keep only the final version of sessions that were re-emitted as they grew or merged."""
    window = Window.partitionBy("msg_key").orderBy("first_at", F.desc("n_messages"))
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_end = sessions.withColumn("reached", previous_end)
    return with_previous_end.filter("reached IS NULL OR reached < first_at").drop(
        "reached"
    )


def update_partition_activity(
    activity: DataFrame, messages: DataFrame, idle_threshold: timedelta
) -> DataFrame:
    """Merge ``messages`` into each partition's activity periods (see ``ACTIVITY_SCHEMA``).

    A gap longer than ``idle_threshold`` starts a new period. The update is idempotent and
    handles out-of-order messages.
    """
    partition_keys = ["topic", "msg_partition"]
    per_bucket = messages.groupBy(
        *partition_keys, time_bucket_index("msg_timestamp", idle_threshold)
    ).agg(
        F.expr("min(msg_timestamp) AS first_at"),
        F.expr("max(msg_timestamp) AS last_at"),
    )
    window = Window.partitionBy(*partition_keys).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        activity.union(
            per_bucket.filter("first_at IS NOT NULL").select(*ACTIVITY_SCHEMA)
        )
        .withColumn(
            "resumes",
            micros_between(previous_end, "first_at") > to_micros(idle_threshold),
        )
        .withColumn("spell_no", F.count_if("resumes").over(window))
        .groupBy(*partition_keys, "spell_no")
        .agg(F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at"))
        .select(*ACTIVITY_SCHEMA)
    )


def find_idle_periods(activity: DataFrame, idle_threshold: timedelta) -> DataFrame:
    """Find periods longer than ``idle_threshold`` in which a partition delivered no messages.

    ``resumed_at`` is null if the partition is still idle at the feed's latest arrival time.
    """
    window = Window.partitionBy("topic", "msg_partition").orderBy("first_at")
    feed_end = activity.agg(F.max("last_at")).scalar()
    return (
        activity.withColumn("resumed_at", F.lead("first_at").over(window))
        .withColumn(
            "pause", micros_between("last_at", F.coalesce("resumed_at", feed_end))
        )
        .filter(f"pause > {to_micros(idle_threshold)}")
        .selectExpr(
            "topic",
            "msg_partition",
            "last_at AS silent_from",
            "resumed_at",
            "pause DIV 1000000 AS silent_seconds",
        )
    )


def match_corrections(
    invalid_df: DataFrame, valid_df: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Add ``corrected_at``: the ID's first ``sound_at`` after ``broken_at``, within ``tolerance``.

    This is a forward as-of join. Both sides are unioned and windowed by transaction ID to avoid
    a many-to-many join.
    """
    salted_join = SaltedJoin(MESSAGE_KEY)
    timeline = (
        invalid_df.select(
            "transaction_id",
            F.expr("broken_at AS instant"),
            salted_join.bit().alias("salt"),
        )
        .unionByName(
            valid_df.selectExpr("transaction_id", "sound_at AS instant", "sound_at"),
            allowMissingColumns=True,
        )
        .groupBy("transaction_id", "instant")
        .agg(salted_join.used("salt"), F.expr("min(sound_at) AS sound_at"))
        .withColumn("slot", time_bucket_index("instant", _MATCH_BUCKET_DURATION))
    )
    next_valid_by_bucket = (
        timeline.groupBy("transaction_id", "slot")
        .agg(F.expr("min(sound_at) AS sound_at"))
        .select(
            "transaction_id",
            "slot",
            _next_valid_timestamp("slot").alias("in_later_slot"),
        )
    )
    matches = (
        timeline.withColumn("in_same_slot", _next_valid_timestamp("instant", "slot"))
        .filter("salts.n_rows > 0")
        .join(next_valid_by_bucket, ["transaction_id", "slot"])
        .selectExpr(
            "transaction_id",
            "instant AS broken_at",
            "salts",
            "coalesce(in_same_slot, in_later_slot) AS corrected_at",
        )
        .filter(micros_between("broken_at", "corrected_at") <= to_micros(tolerance))
    )
    return salted_join.attach(invalid_df, matches, ["transaction_id", "broken_at"])


def _next_valid_timestamp(order_column: str, *partition_keys: str) -> Column:
    window = Window.partitionBy("transaction_id", *partition_keys).orderBy(
        F.desc(order_column)
    )
    return F.min("sound_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
