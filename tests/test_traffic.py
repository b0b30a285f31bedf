"""Tests for transaction generation, defect injection and publishing."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from dqstream.jobs.publishing import publish_test_feed
from dqstream.operators.injection import (
    LOCATIONS,
    generate_transactions,
    inject_defects,
)
from dqstream.plans.traffic import queries
from dqstream.schemas import MESSAGE_KEY, TRANSACTION_SCHEMA
from dqstream.settings import DEFAULT_RATES, Settings
from dqstream.sinks.messages import send_to_broker
from dqstream.sources.tables import load
from tests import made_up, naive
from tests.support import (
    assert_same_rows,
    assert_same_tuples,
    to_records,
    read_input_rows,
    to_sorted_tuples,
)

STATUS_BY_ISSUE = {
    "normal": "VALID",
    "missing_value": "INVALID",
    "duplicate": "DUPLICATE",
    "invalid_value": "INVALID",
    "schema_violation": "SCHEMA_VIOLATION",
    "anomaly": "ANOMALY",
}


def describe_difference(source: dict, raw_json: str) -> str | None:
    """Describe the single field that differs from the source transaction, or return None if unchanged."""
    payload = json.loads(raw_json)
    changed_keys = [
        key for key in source | payload if source.get(key, ...) != payload.get(key, ...)
    ]
    if not changed_keys:
        return None
    (key,) = changed_keys
    value = payload.get(key, "removed")
    if isinstance(value, float) and value.is_integer() and -5000 <= value <= -100:
        value = "negative"
    elif isinstance(value, float) and value == round(value, 2) and 1e5 <= value <= 1e6:
        value = "high"
    return f"{key} {value}"


def assert_counts_match_rates(rates: dict, counts: Counter):
    assert set(counts) == set(rates)
    for category, rate in rates.items():
        stddev = math.sqrt(counts.total() * rate * (1 - rate))
        assert abs(counts[category] - counts.total() * rate) <= 5 * stddev, category


def test_issue_counts_match_rates_and_duplicates_copy_earlier_messages(
    spark, medium_dir
):
    messages = to_sorted_tuples(queries.publish_defective_feed(spark, medium_dir))
    source_ids = sorted(
        row["transaction_id"]
        for row in read_input_rows(medium_dir, "clean_transactions")
    )
    assert [source_id for source_id, _, _ in messages] == source_ids
    assert_counts_match_rates(DEFAULT_RATES, Counter(issue for _, issue, _ in messages))

    originals, relative_positions = [], []
    for _, issue, raw_json in messages:
        if issue == "duplicate":
            relative_positions.append(originals.index(raw_json) / len(originals))
        else:
            originals.append(raw_json)
    assert_counts_match_rates(
        {False: 0.5, True: 0.5}, Counter(pos < 0.5 for pos in relative_positions)
    )


def test_each_issue_changes_one_field_with_expected_distribution(spark, medium_dir):
    source_by_id = {
        row["transaction_id"]: row
        for row in read_input_rows(medium_dir, "clean_transactions")
    }
    rates = dict.fromkeys(
        ["missing_value", "invalid_value", "schema_violation", "anomaly"], 0.2
    )
    messages = to_sorted_tuples(
        inject_defects(load(spark, medium_dir, "clean_transactions"), rates)
    )
    nulled_fields = ("customer_id", "amount", "payment_method", "location")
    invalid_changes = ("amount negative", "payment_method BITCOIN", "status UNKNOWN")
    expected_rates = {
        ("normal", None): 0.2,
        ("anomaly", "amount high"): 0.2,
        ("schema_violation", "unexpected_field INVALID_FIELD"): 0.1,
        **{
            ("schema_violation", f"{field} removed"): 0.1 / 3
            for field in nulled_fields[:3]
        },
        **{("missing_value", f"{field} None"): 0.05 for field in nulled_fields},
        **{("invalid_value", change): 0.2 / 3 for change in invalid_changes},
    }
    counts = Counter(
        (issue, describe_difference(source_by_id[key], text))
        for key, issue, text in messages
    )
    assert_counts_match_rates(expected_rates, counts)


def test_injection_depends_on_seed_not_row_order(spark, odd_dir):
    clean_df = load(spark, odd_dir, "clean_transactions")
    baseline = inject_defects(clean_df).toArrow()
    assert_same_rows(inject_defects(clean_df.repartition(5)), baseline)
    assert to_sorted_tuples(inject_defects(clean_df, seed=1)) != to_sorted_tuples(
        baseline
    )


def test_publish_uses_rule_file_rates_and_writes_only_payloads(
    spark, odd_dir, tmp_path
):
    rules_path = tmp_path / "rules.json"
    output_dir = tmp_path / "outbox"
    rules_path.write_text(made_up.make_rule_file({"duplicate": 1}))
    clean_df = load(spark, odd_dir, "clean_transactions")
    messages = to_sorted_tuples(
        publish_test_feed(clean_df, str(output_dir), str(rules_path))
    )
    assert [issue for _, issue, _ in messages] == ["normal"] + ["duplicate"] * (
        len(messages) - 1
    )
    output_text = "".join(
        path.read_text("utf-8") for path in Path(output_dir).rglob("*.txt")
    )
    assert output_text == f"{messages[0][2]}\n" * len(messages)


def test_send_to_broker_writes_payloads_as_utf8_values(spark, folder, monkeypatch):
    # The Kafka connector is not bundled with PySpark, so write to Parquet instead.
    requested_formats = []
    original_format = DataFrameWriter.format

    def fake_format(writer, format_name):
        requested_formats.append(format_name)
        return original_format(writer, "parquet").option("path", folder)

    monkeypatch.setattr(DataFrameWriter, "format", fake_format)
    send_to_broker(
        made_up.messages(spark, ['{"é": null}']), "example.invalid:9092", "sales"
    )
    assert requested_formats == ["kafka"]
    assert to_records(spark.read.parquet(folder)) == [{"value": '{"é": null}'.encode()}]


def test_rejects_unknown_issues_and_negative_rates(spark, odd_dir):
    for rates in ({"typo": 0.1}, {"anomaly": -0.1}):
        with pytest.raises(ValueError):
            inject_defects(load(spark, odd_dir, "clean_transactions"), rates)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_validation_detects_every_injected_defect(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    issue_counts = Counter(
        to_sorted_tuples(queries.publish_defective_feed(spark, data_dir), "issue")
    )
    assert issue_counts.total() == len(read_input_rows(data_dir, "clean_transactions"))
    expected = [
        (issue, STATUS_BY_ISSUE[issue], n, 1.0)
        for (issue,), n in sorted(issue_counts.items())
    ]
    assert (
        to_sorted_tuples(queries.defect_detection_recall(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_transactions_round_trip_through_json(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    messages = to_sorted_tuples(
        queries.transactions_to_json(spark, data_dir), *MESSAGE_KEY, "raw_json"
    )
    assert all(naive.schema_error(raw_json) is None for *_, raw_json in messages)
    silver_rows = to_sorted_tuples(
        load(spark, data_dir, "silver_history"), *MESSAGE_KEY, *TRANSACTION_SCHEMA
    )
    assert_same_tuples(
        [(*key, *naive.fields(raw_json)) for *key, raw_json in messages], silver_rows
    )


def test_generated_transactions_match_settings(spark):
    settings = Settings(
        min_amount=5, max_amount=6, payment_methods=("A", "B"), statuses=("S",)
    )
    rows = to_records(generate_transactions(spark, 600, settings))
    assert [row["transaction_id"] for row in rows] == [
        f"TXN{i}" for i in range(10001, 10601)
    ]
    assert_counts_match_rates(
        dict.fromkeys(LOCATIONS, 1 / 6), Counter(row["location"] for row in rows)
    )
    assert {(row["payment_method"], row["status"]) for row in rows} == {
        ("A", "S"),
        ("B", "S"),
    }
    for row in rows:
        assert 5 <= row["amount"] == round(row["amount"], 2) <= 6
        assert 1000 <= int(row["customer_id"].removeprefix("CUST")) <= 9999
        age = datetime.now(UTC) - datetime.fromisoformat(row["transaction_timestamp"])
        assert timedelta(0) <= age < timedelta(minutes=10)


def test_each_config_with_rates_gets_its_own_issue_distribution(
    spark, medium_dir, tmp_path
):
    configs = [
        made_up.make_rule_file({"anomaly": 0.75, "duplicate": 0.75}),
        made_up.make_rule_file(),
        "{",
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        clean_transactions=read_input_rows(medium_dir, "clean_transactions"),
        rule_configs=[
            {"config_id": i, "config_json": config} for i, config in enumerate(configs)
        ],
    )
    rows = to_records(queries.publish_with_configs(spark, data_dir))
    assert len(rows) == 12
    for config_id, rates in enumerate(
        [{"anomaly": 0.75, "duplicate": 0.25}, DEFAULT_RATES]
    ):
        config_rows = [row for row in rows if row["config_id"] == config_id]
        shares = {row["issue"]: row["expected_share"] for row in config_rows}
        counts = Counter({row["issue"]: row["n_messages"] for row in config_rows})
        assert shares == dict.fromkeys(DEFAULT_RATES, 0) | rates
        assert counts.total() == len(read_input_rows(data_dir, "clean_transactions"))
        assert_counts_match_rates(shares, counts)
