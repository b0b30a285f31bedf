"""Tests for cross-message validation, configurable rules and field normalization."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from dqstream.errors import UnreadableInputError
from dqstream.operators.duplicates import flag_shared_ids
from dqstream.operators.merges import KNOWN_IDS_SCHEMA
from dqstream.operators.parsing import parse_payloads
from dqstream.operators.repair import normalize_fields
from dqstream.operators.rules import TRANSACTION_RULES, RuleSet
from dqstream.operators.validation import (
    compute_batch_metrics,
    validate_messages,
    validate_table,
)
from dqstream.schemas import METRIC_COUNTS_SCHEMA, VERDICT_SCHEMA
from dqstream.settings import DEFAULT_RATES, Settings, parse_issue_rates, read_settings
from tests.made_up import make_df, messages, payload, make_rule_file
from tests.support import to_sorted_tuples


def ids(*transaction_ids: str | None) -> list[str]:
    return [
        payload(transaction_id=transaction_id) for transaction_id in transaction_ids
    ]


def values_by_offset(df, column: str) -> list:
    return [value for _, value in to_sorted_tuples(df, "msg_offset", column)]


def test_flags_ids_from_earlier_batches_as_duplicates(spark):
    messages_df = messages(
        spark, ids("a", "a", "", None), ids("a", "A", "a ", "", "c", "c", None)
    )
    duplicates_df = validate_messages(messages_df).filter(
        "quality_status = 'DUPLICATE'"
    )
    assert to_sorted_tuples(duplicates_df, "batch_id", "transaction_id") == [
        (1, ""),
        (1, "a"),
    ]


def test_duplicate_detection_includes_ids_from_invalid_messages(spark):
    messages_df = messages(spark, [payload("status")], [payload(amount=-1)])
    assert values_by_offset(validate_messages(messages_df), "quality_reason") == [
        "Missing fields: status, Missing value: status",
        "Duplicate transaction_id, Invalid amount",
    ]


def test_known_ids_match_only_from_history_or_earlier_batches(spark):
    id_rows = [
        ("old", True, None),
        ("early", False, 0),
        ("replayed", False, 1),
        ("later", False, 2),
    ]
    known_ids_df = make_df(
        spark,
        KNOWN_IDS_SCHEMA,
        [dict(zip(KNOWN_IDS_SCHEMA, row)) for row in id_rows * 2],
    )
    messages_df = messages(spark, [], ids("old", "early", "replayed", "later", "new"))
    validated_df = validate_messages(messages_df, known_ids=known_ids_df)
    assert values_by_offset(validated_df, "is_duplicate") == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert values_by_offset(validated_df, "in_history") == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_ml_anomaly_flag_propagates_to_same_id_within_batch(spark):
    parsed_df = parse_payloads(
        messages(spark, ids("a", "a", "b", None, None, "c"), ids("a"))
    )
    flagged_df = flag_shared_ids(
        parsed_df.withColumn("is_anomaly", F.expr("msg_offset IN (0, 3, 5)"))
    )
    assert values_by_offset(flagged_df, "ml_anomaly") == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_metrics_count_anomalies_by_reason_regardless_of_status(spark):
    outlier = payload(amount=1e6)
    reason_as_field = payload(**{"Isolation Forest anomaly": 1})
    df = messages(
        spark,
        [payload(), outlier, payload(amount=1e6, status="?"), reason_as_field],
        [outlier],
    )
    metrics_df = compute_batch_metrics(validate_messages(df))
    assert to_sorted_tuples(
        metrics_df, "batch_id", *METRIC_COUNTS_SCHEMA, "quality_score"
    ) == [
        (0, 4, 1, 1, 0, 1, 3, 25.0),
        (1, 1, 0, 0, 1, 0, 1, 0.0),
    ]


def test_validates_arbitrary_table_with_custom_rules(spark):
    rules = RuleSet(
        "order_no", ["size"], "unit_price", 10.0, {"size": ["S", "it's L"]}, 2.0
    )
    orders_df = spark.createDataFrame(
        [
            (1, "it's L", 2.0, 0),
            (1, "S", 11.0, 1),
            (2, None, 1.0, 1),
            (3, "M", None, None),
        ],
        "order_no int, size string, unit_price double, day int",
    )
    assert to_sorted_tuples(
        validate_table(orders_df, rules, F.col("day")), *VERDICT_SCHEMA
    ) == [
        ("DUPLICATE", "Duplicate order_no, High unit price anomaly"),
        ("INVALID", "Invalid size"),
        ("INVALID", "Missing value: size, Invalid unit price"),
        ("VALID", ""),
    ]


def test_empty_allowlist_rejects_all_values(spark):
    rules = replace(TRANSACTION_RULES, allowed_values={"status": ()})
    validated_df = validate_messages(
        messages(spark, [payload(), payload(status=None)]), rules
    )
    assert values_by_offset(validated_df, "quality_reason") == [
        "Invalid status",
        "Missing value: status",
    ]


def test_normalize_fields_is_idempotent(spark):
    invalid_payloads = [
        payload(amount="7.50", status="\xa0failed "),
        payload(amount="7.", status="ſ"),
    ]
    normalized_df = normalize_fields(parse_payloads(messages(spark, invalid_payloads)))
    assert to_sorted_tuples(normalized_df, "amount", "status", "mended") == [
        (None, "ſ", False),
        (7.5, "FAILED", True),
    ]
    assert values_by_offset(normalize_fields(normalized_df), "mended") == [False, False]


def test_reads_rates_and_rules_from_rule_file(spark, tmp_path):
    path = tmp_path / "rules.json"
    path.write_text(make_rule_file({"anomaly": 0.5}))
    settings = read_settings(spark, str(path))
    assert settings.rates == dict.fromkeys(DEFAULT_RATES, 0.0) | {
        "anomaly": 0.5,
        "normal": 0.5,
    }
    messages_df = messages(
        spark, [payload(amount=99), payload(amount=5001), payload(status="UNKNOWN")]
    )
    statuses = values_by_offset(
        validate_messages(messages_df, settings.rules()), "quality_status"
    )
    assert statuses == ["INVALID", "ANOMALY", "VALID"]


def test_example_rule_file_matches_default_settings(spark, pytestconfig):
    assert (
        read_settings(spark, str(pytestconfig.rootpath / "examples/rules.json"))
        == Settings()
    )


@pytest.mark.parametrize(
    "text", [None, "", make_rule_file()[:-1], make_rule_file(max_transaction_amount=1)]
)
def test_missing_or_invalid_rule_file_raises_unreadable_input_error(
    spark, tmp_path, text
):
    path = tmp_path / "rules.json"
    if text is not None:
        path.write_text(text)
    with pytest.raises(UnreadableInputError, match="rules.json"):
        read_settings(spark, str(path))


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        ('{"anomaly": 0.7, "duplicate": 0.7}', {"anomaly": 0.7, "duplicate": 0.3}),
        ('{"duplicate": 0.7, "anomaly": 0.7}', {"duplicate": 0.7, "anomaly": 0.3}),
        ('{"Anomaly": 0.9, "anomaly": 1}', {"normal": 0.9, "anomaly": 0.1}),
        (
            '{"anomaly": 0, "duplicate": 1, "anomaly": 0.25}',
            {"anomaly": 0.25, "duplicate": 0.75},
        ),
        (
            '{"normal": 0.5, "duplicate": -0.2, "anomaly": 0.3}',
            {"normal": 0.9, "anomaly": 0.1},
        ),
        ("{}", {"normal": 1}),
    ],
)
def test_rates_are_applied_in_file_order_without_rescaling(rates, expected):
    parsed_rates = parse_issue_rates(f'{{"quality_injection_rates": {rates}}}')
    assert parsed_rates == dict.fromkeys(DEFAULT_RATES, 0) | expected


@pytest.mark.parametrize(
    "rates", ['{"a": "1"}', '{"a": true}', '{"a": 1e999}', "[1]", "null", "{"]
)
def test_malformed_or_non_finite_rates_parse_to_none(rates):
    assert parse_issue_rates(f'{{"quality_injection_rates": {rates}}}') is None
