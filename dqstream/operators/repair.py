"""Repair formatting errors in messages, and rescore and deduplicate the Silver table."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.forest.detector import AnomalyDetector
from dqstream.functions import payload
from dqstream.functions.quality import ANOMALY, DUPLICATE, VALID, sums
from dqstream.operators.duplicates import flag_shared_ids
from dqstream.operators.ordering import nulls_last_key
from dqstream.operators.parsing import parse_payloads
from dqstream.operators.rules import (
    apply_field_rules,
    apply_value_rules,
    is_invalid,
    with_verdict,
)
from dqstream.operators.skew import replicate_rows
from dqstream.operators.validation import apply_stateless_checks
from dqstream.schemas import MESSAGE_KEY

_PADDING_CHARS = " \N{NO-BREAK SPACE}"


def normalize_fields(parsed_df: DataFrame) -> DataFrame:
    """Trim and uppercase the method and status, unquote the amount, and add a ``mended`` flag."""
    tagged_amount = payload.parse_tagged(
        payload.tag_strings(F.col("raw_json")), ["amount"]
    )["amount"]
    digits = F.regexp_substr(
        payload.string_value(F.col("_quoted")), F.lit(r"\A\d+(\.\d+)?\z")
    )
    normalized_cols = {
        "amount": F.coalesce("amount", digits.try_cast("double")),
        "payment_method": _trim_and_uppercase("payment_method"),
        "status": _trim_and_uppercase("status"),
    }
    before = F.struct(*normalized_cols)
    after = F.struct(*(column.alias(name) for name, column in normalized_cols.items()))
    return (
        parsed_df.withColumn("_quoted", F.when(F.isnull("amount"), tagged_amount))
        .withColumns({**normalized_cols, "mended": before != after})
        .drop("_quoted")
    )


def _trim_and_uppercase(field: str) -> Column:
    # Uppercase ASCII letters only: a homoglyph from another script is not a formatting error.
    return F.translate(
        F.btrim(field, F.lit(_PADDING_CHARS)), ascii_lowercase, ascii_uppercase
    )


def repair_invalid(messages: DataFrame) -> DataFrame:
    """Normalize invalid messages and return the changed, non-duplicate ones, revalidated."""
    invalid_df = (
        apply_stateless_checks(messages)
        .filter("schema_error IS NULL")
        .filter(is_invalid())
    )
    repaired_df = normalize_fields(invalid_df).filter("mended")
    flagged_df = flag_shared_ids(
        repaired_df, sightings=parse_payloads(messages, ["transaction_id"])
    )
    return with_verdict(apply_field_rules(flagged_df.filter("NOT is_duplicate")))


def rescore(silver: DataFrame, detector: AnomalyDetector) -> DataFrame:
    """Reclassify valid and anomalous rows, keeping the previous status in ``old_status``.

    Silver may not record which rows shared a batch, so each row is scored on its own amount. Rows
    with any other status keep their status and reason.
    """
    scored_df = detector(apply_value_rules(silver)).selectExpr(
        *silver.columns,
        "quality_status AS old_status",
        "quality_reason AS old_reason",
        "amount_anomaly",
        "is_anomaly AND transaction_id IS NOT NULL AS ml_anomaly",
    )
    should_rescore = f"old_status IN ('{VALID}', '{ANOMALY}')"
    verdict_cols = {
        "quality_status": F.expr(f"if({should_rescore}, quality_status, old_status)"),
        "quality_reason": F.expr(f"if({should_rescore}, quality_reason, old_reason)"),
    }
    return (
        with_verdict(scored_df)
        .withColumns(verdict_cols)
        .select(*silver.columns, "old_status")
    )


def deduplicate_messages(silver: DataFrame) -> DataFrame:
    """Keep the most informative row per message key, with the original row count in ``n_copies``.

    A replayed message may be marked as a duplicate of itself, so any other status is preferred.
    """
    status_rank = F.expr(
        f"if(quality_status IS NULL, 2, int(quality_status = '{DUPLICATE}'))"
    )
    non_key_cols = [name for name in silver.columns if name not in MESSAGE_KEY]
    candidate = F.struct(
        status_rank.alias("rank"), nulls_last_key(non_key_cols).alias("row")
    )
    return (
        silver.groupBy(*MESSAGE_KEY)
        .agg(F.min(candidate).alias("best"), F.expr("count(*) AS n_copies"))
        .select(*MESSAGE_KEY, "best.row.*", "n_copies")
        .select(*silver.columns, "n_copies")
    )


def get_dropped_duplicates(silver: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate_messages`` dropped from ``silver``.

    The difference is a sum of +1 and -1 weights, so identical rows aggregate before the shuffle.
    """
    weighted_df = silver.selectExpr("*", "1L AS surplus").union(
        deduplicated_df.selectExpr(*silver.columns, "-1L")
    )
    dropped_counts = weighted_df.groupBy(*silver.columns).agg(*sums("surplus"))
    return replicate_rows(dropped_counts, "surplus").select(*silver.columns)
