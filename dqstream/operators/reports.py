"""Reports over the Silver table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqstream.functions import payload
from dqstream.functions.quality import (
    ANOMALY,
    DUPLICATE,
    INVALID,
    VALID,
    is_finite,
    is_not_valid,
    reason_contains,
    quality_score,
    status_counts,
    sums,
)
from dqstream.functions.times import utc_date
from dqstream.operators.rules import FOREST_ANOMALY, MISSING_VALUE, TRANSACTION_RULES
from dqstream.schemas import LISTING_SCHEMA, MESSAGE_KEY

REASONS = (
    payload.MALFORMED,
    payload.MISSING_FIELDS,
    payload.UNEXPECTED_FIELDS,
    MISSING_VALUE,
    *(check.reason for check in TRANSACTION_RULES.checks if not check.detailed),
)


def kpis(silver: DataFrame) -> DataFrame:
    """Return one row of KPIs. Anomalies are counted by status, unlike in the batch metrics."""
    counts = silver.agg(*status_counts(VALID, INVALID, DUPLICATE, ANOMALY))
    return counts.select("*", quality_score())


def status_distribution(silver: DataFrame) -> DataFrame:
    """Rank statuses by row count. The unpartitioned window has only one row per status."""
    frequency_window = Window.orderBy(F.desc("n_records"), "quality_status")
    return (
        silver.filter("quality_status IS NOT NULL")
        .groupBy("quality_status")
        .agg(F.expr("count(*) AS n_records"))
        .withColumn("row_no", F.row_number().over(frequency_window).cast("bigint"))
    )


def forest_anomalies(silver: DataFrame) -> DataFrame:
    """Return the transactions flagged by the Isolation Forest, regardless of final status."""
    return silver.filter(reason_contains(FOREST_ANOMALY)).select(*LISTING_SCHEMA)


def problem_transactions(silver: DataFrame) -> DataFrame:
    """Return the transactions with any status other than valid."""
    return silver.filter(is_not_valid()).select(*LISTING_SCHEMA)


def recent_transactions(silver: DataFrame, count: int = 20) -> DataFrame:
    """Return the last ``count`` transactions received, breaking ties deterministically.

    If there is no ``msg_timestamp`` column to sort by, all transactions are returned.
    """
    if "msg_timestamp" not in silver.columns:
        return silver.selectExpr(
            "monotonically_increasing_id() + 1 AS row_no", *LISTING_SCHEMA
        )
    key_cols = [name for name in MESSAGE_KEY if name in silver.columns]
    sort_cols = [F.desc("msg_timestamp"), *key_cols, *LISTING_SCHEMA]
    row_no = (
        F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint").alias("row_no")
    )
    return silver.orderBy(*sort_cols).limit(count).select(row_no, *LISTING_SCHEMA)


def compute_daily_kpis(silver: DataFrame) -> DataFrame:
    """Compute status counts, the quality score and a rolling 7-day score per UTC day.

    The unpartitioned window has only one row per day.
    """
    rolling_window = Window.orderBy(F.unix_date("msg_date")).rangeBetween(-6, 0)
    score_7d = (
        F.sum("valid_records").over(rolling_window)
        * 100.0
        / F.sum("total_records").over(rolling_window)
    )
    return (
        silver.groupBy(utc_date("msg_timestamp").alias("msg_date"))
        .agg(*status_counts())
        .select("*", quality_score(), score_7d.alias("score_7d"))
    )


def compute_reason_breakdown(silver: DataFrame) -> DataFrame:
    """Count the rows with each reason per UTC day, and those for which it is the only reason.

    Reason strings repeat heavily, so they are pre-aggregated and each is searched only once.
    """
    matched_reasons = F.array_compact(
        F.array(*(F.when(reason_contains(reason), reason) for reason in REASONS))
    )
    # Every reason string also emits a null reason, whose count is the daily total.
    daily_total = F.expr(
        "max(if(reason IS NULL, n_records, NULL)) OVER (PARTITION BY msg_date)"
    )
    return (
        silver.groupBy(utc_date("msg_timestamp").alias("msg_date"), "quality_reason")
        .agg(F.expr("count(*) AS n"))
        .withColumn("found", matched_reasons)
        .withColumn("reason", F.expr("explode(array_append(found, string(NULL)))"))
        .groupBy("msg_date", "reason")
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("sum(if(size(found) = 1, n, 0)) AS sole_records"),
        )
        .withColumn("share", F.col("n_records") / daily_total)
        .filter("reason IS NOT NULL")
    )


def build_customer_scorecard(silver: DataFrame) -> DataFrame:
    """Summarize each customer's problem records: count, most common status and total amount."""
    customer_records = silver.filter("customer_id IS NOT NULL")
    positive_amount = F.when(
        is_finite("amount") & F.expr("amount > 0"), F.col("amount")
    ).otherwise(0.0)
    status_totals = customer_records.groupBy("customer_id", "quality_status").agg(
        *status_counts(VALID),
        F.sum(positive_amount).alias("money"),
        F.expr("max(msg_timestamp) AS last_at"),
    )
    customer_totals = (
        status_totals.withColumn("problem", is_not_valid())
        .groupBy("customer_id")
        .agg(
            *sums("total_records", "valid_records"),
            F.expr("sum(if(problem, money, 0D)) AS problem_amount"),
            F.expr("max(last_at) FILTER (WHERE problem) AS last_problem_at"),
            F.expr(
                "min_by(quality_status, struct(-total_records, quality_status)) "
                "FILTER (WHERE problem AND quality_status IS NOT NULL) AS top_problem"
            ),
        )
    )
    distinct_counts = customer_records.groupBy("customer_id").agg(
        F.expr("count(DISTINCT transaction_id) AS distinct_transactions")
    )
    return customer_totals.join(distinct_counts, "customer_id").select(
        "customer_id",
        "total_records",
        "distinct_transactions",
        F.expr("total_records - valid_records AS problem_records"),
        "problem_amount",
        "last_problem_at",
        "top_problem",
        quality_score(),
    )


def compute_segment_totals(silver: DataFrame) -> DataFrame:
    """Compute the quality score by location and payment method, with subtotals and a grand total.

    ``breakdown`` distinguishes a subtotal from a group whose key is null.
    """
    segment_cols = ["location", "payment_method"]
    count_cols = ["total_records", "valid_records", "anomaly_records"]
    breakdown_sql = (
        "array('both', 'location', 'payment_method', 'total')[int(grouping_id())]"
    )
    return (
        silver.groupBy(*segment_cols)
        .agg(*status_counts(VALID, ANOMALY))
        .cube(*segment_cols)
        .agg(F.expr(f"{breakdown_sql} AS breakdown"), *sums(*count_cols))
        .select("breakdown", *segment_cols, *count_cols, quality_score())
    )
