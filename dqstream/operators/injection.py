"""Synthetic test data: valid transactions, and messages with known defects injected."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dqstream.functions.draws import RandomDraws
from dqstream.functions.payload import to_payload
from dqstream.functions.times import iso_text
from dqstream.operators.ordering import with_running_total
from dqstream.operators.validation import validate_messages
from dqstream.schemas import TRANSACTION_SCHEMA
from dqstream.settings import DEFAULT_RATES, Settings
from dqstream.sinks.scratch import materialize

# Values used to generate transactions.
FIRST_TRANSACTION_ID = 10001
CUSTOMER_ID_RANGE = (1000, 9999)
LOCATIONS = ("Mumbai", "Pune", "Delhi", "Bangalore", "Hyderabad", "Chennai")

# Fields and values used to inject defects.
NULLED_FIELDS = ("customer_id", "amount", "payment_method", "location")
REMOVED_FIELDS = ("customer_id", "amount", "payment_method")
INVALID_STRING_VALUES = {"payment_method": "BITCOIN", "status": "UNKNOWN"}
INVALID_AMOUNT_RANGE = (-5000, -100)
ANOMALOUS_AMOUNT_RANGE = (100000, 1000000)
EXTRA_FIELD = ("unexpected_field", "INVALID_FIELD")


def generate_transactions(
    spark: SparkSession,
    count: int,
    settings: Settings,
    seed: int = 42,
    start_id: int = FIRST_TRANSACTION_ID,
) -> DataFrame:
    """Generate ``count`` valid transactions with consecutive ids and the current timestamp."""
    rng = RandomDraws(seed, "id")
    return spark.range(start_id, start_id + count).select(
        F.format_string("TXN%d", "id").alias("transaction_id"),
        F.format_string("CUST%d", rng.whole("customer", *CUSTOMER_ID_RANGE)).alias(
            "customer_id"
        ),
        rng.money("amount", settings.min_amount, settings.max_amount).alias("amount"),
        rng.choice("method", settings.payment_methods).alias("payment_method"),
        rng.choice("location", LOCATIONS).alias("location"),
        iso_text(F.current_timestamp()).alias("transaction_timestamp"),
        rng.choice("status", settings.statuses).alias("status"),
    )


def inject_defects(
    transactions: DataFrame, rates: Mapping[str, float] = DEFAULT_RATES, seed: int = 42
) -> DataFrame:
    """Convert transactions to ``(source_id, issue, raw_json)`` messages with random defects.

    Ids must be unique. Each row's issue is sampled from ``rates``, with the remaining probability
    assigned to ``normal``. A duplicate copies a random non-duplicate message with a smaller id,
    including its defects. The smallest id has nothing to copy, so it is never a duplicate.
    """
    rng = RandomDraws(seed, "transaction_id")
    min_id = transactions.agg(F.min("transaction_id")).first()[0]
    issue = _sample_issue_type(rng, rates, can_repeat=F.col("transaction_id") > min_id)
    labelled = transactions.withColumn("issue", issue)

    copied_ids = _sample_original_ids(labelled, rng)
    originals = labelled.filter("issue != 'duplicate'")
    messages = originals.selectExpr(
        "*", "transaction_id AS source_id", "issue AS label"
    ).unionByName(
        originals.join(copied_ids, "transaction_id").selectExpr(
            "*", "'duplicate' AS label"
        )
    )
    return messages.select(
        "source_id", F.expr("label AS issue"), _payload(rng).alias("raw_json")
    )


def _sample_issue_type(
    rng: RandomDraws, rates: Mapping[str, float], can_repeat: Column
) -> Column:
    if any(rate < 0 for rate in rates.values()) or not set(rates) <= set(DEFAULT_RATES):
        raise ValueError(
            f"Rates must not be negative, and be for {', '.join(DEFAULT_RATES)}"
        )
    sample = rng.fraction("issue")
    cases = [
        F.when(sample < threshold, issue)
        for issue, threshold in zip(rates, accumulate(rates.values()))
    ]
    sampled_issue = F.coalesce(*cases, F.lit("normal"))
    return F.when(~can_repeat & (sampled_issue == "duplicate"), "normal").otherwise(
        sampled_issue
    )


def _sample_original_ids(labelled: DataFrame, rng: RandomDraws) -> DataFrame:
    # A running count in id order gives each original's rank and how many precede each duplicate.
    indicators = labelled.selectExpr(
        "transaction_id", "bigint(issue != 'duplicate') AS is_original"
    )
    ranked = materialize(
        with_running_total(indicators, ["transaction_id"], "is_original")
    )
    sampled_ranks = ranked.filter("is_original = 0").select(
        F.expr("transaction_id AS source_id"),
        (rng.below("original", F.col("running")) + 1).alias("running"),
    )
    originals = ranked.filter("is_original = 1")
    return sampled_ranks.join(originals, "running").select(
        "source_id", "transaction_id"
    )


def _payload(rng: RandomDraws) -> Column:
    def has_issue(issue: str) -> Column:
        return F.expr(f"issue = '{issue}'")

    nulled_field = F.when(
        has_issue("missing_value"), rng.choice("nulled", NULLED_FIELDS)
    )
    invalid_field = F.when(
        has_issue("invalid_value"),
        rng.choice("spoilt", ["amount", *INVALID_STRING_VALUES]),
    )
    invalid_values = {
        "amount": rng.whole("negative", *INVALID_AMOUNT_RANGE),
        **INVALID_STRING_VALUES,
    }

    values = []
    for name in TRANSACTION_SCHEMA:
        value = F.col(name)
        if name == "amount":
            value = F.when(
                has_issue("anomaly"), rng.money("high", *ANOMALOUS_AMOUNT_RANGE)
            ).otherwise(value)
        if name in invalid_values:
            value = F.when(invalid_field == name, invalid_values[name]).otherwise(value)
        if name in NULLED_FIELDS:
            value = F.when(nulled_field == name, None).otherwise(value)
        values.append(value.alias(name))

    removed_field = F.when(
        rng.fraction("violation") < 0.5, rng.choice("removed", REMOVED_FIELDS)
    )
    payload = F.when(~has_issue("schema_violation"), to_payload(*values))
    for name in REMOVED_FIELDS:
        payload = payload.when(
            removed_field == name,
            to_payload(*(key for key in TRANSACTION_SCHEMA if key != name)),
        )
    extra_key, extra_value = EXTRA_FIELD
    return payload.otherwise(
        to_payload(*TRANSACTION_SCHEMA, F.lit(extra_value).alias(extra_key))
    )


def compute_detection_recall(messages: DataFrame) -> DataFrame:
    """Validate ``inject_defects`` messages by payload alone and count statuses per issue.

    Duplicates are assigned to a later batch because they are only detected across batches.
    """
    batched = messages.withColumn("batch_id", F.expr("bigint(issue = 'duplicate')"))
    issue_total = F.sum("n_messages").over(Window.partitionBy("issue"))
    return (
        validate_messages(batched, identity=["source_id"])
        .groupBy("issue", "quality_status")
        .agg(F.expr("count(*) AS n_messages"))
        .withColumn("share", F.col("n_messages") / issue_total)
    )
