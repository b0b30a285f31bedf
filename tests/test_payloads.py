"""Tests for parsing, validating and serializing synthetic payloads, many deliberately malformed."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from dqstream.functions.payload import read_fenced, read_fields, transaction_payload
from dqstream.operators.parsing import parse_payloads, with_schema_error
from dqstream.operators.profiling import compute_field_completeness
from dqstream.operators.validation import validate_messages
from dqstream.schemas import TRANSACTION_SCHEMA
from tests import naive
from tests.made_up import VALID_TRANSACTION, make_df, messages, payload
from tests.support import assert_same_tuples, to_records, to_sorted_tuples

VALID_PAYLOAD = payload()
MALFORMED_RESULT = (
    None,
    "SCHEMA_VIOLATION",
    "Malformed JSON, Missing value: transaction_id",
)
CASES = {
    "sound": (VALID_PAYLOAD, 250.5, "VALID", ""),
    "no spaces": (
        json.dumps(VALID_TRANSACTION, separators=(",", ":")),
        250.5,
        "VALID",
        "",
    ),
    "line breaks": (
        json.dumps(VALID_TRANSACTION, indent=2, sort_keys=True),
        250.5,
        "VALID",
        "",
    ),
    "blanks around": (f" \n{VALID_PAYLOAD}\t", 250.5, "VALID", ""),
    "escaped key": (
        VALID_PAYLOAD.replace('"amount"', r'"\u0061mount"'),
        250.5,
        "VALID",
        "",
    ),
    "number as id": (payload(transaction_id=7), 250.5, "VALID", ""),
    "object as location": (payload(location={"a": 1}), 250.5, "VALID", ""),
    "blank location": (payload(location=" "), 250.5, "VALID", ""),
    "long location": (payload(location='é"' * 40_000), 250.5, "VALID", ""),
    "repeated key": (VALID_PAYLOAD[:-1] + ', "amount": 9}', 9.0, "VALID", ""),
    "mended later": (payload(amount="x")[:-1] + ', "amount": 9}', 9.0, "VALID", ""),
    "spoilt later": (
        VALID_PAYLOAD[:-1] + ', "amount": "9"}',
        None,
        "INVALID",
        "Missing value: amount",
    ),
    "at the limit": (payload(amount=100000), 100000.0, "VALID", ""),
    "over the limit": (
        payload(amount=100000.01),
        100000.01,
        "ANOMALY",
        "High amount anomaly",
    ),
    "NaN": (payload(amount=math.nan), math.nan, "ANOMALY", "High amount anomaly"),
    "overflow": (
        VALID_PAYLOAD.replace("250.5", "1e400"),
        math.inf,
        "ANOMALY",
        "High amount anomaly",
    ),
    "negative": (payload(amount=-5), -5.0, "INVALID", "Invalid amount"),
    "null amount": (payload(amount=None), None, "INVALID", "Missing value: amount"),
    "quoted amount": (payload(amount="12.5"), None, "INVALID", "Missing value: amount"),
    "long and quoted": (
        payload(amount="1", location="'é\"" * 40_000),
        None,
        "INVALID",
        "Missing value: amount",
    ),
    "true as amount": (payload(amount=True), None, "INVALID", "Missing value: amount"),
    "lower case": (
        payload(payment_method="upi"),
        250.5,
        "INVALID",
        "Invalid payment method",
    ),
    "empty method": (
        payload(payment_method=""),
        250.5,
        "INVALID",
        "Invalid payment method",
    ),
    "two faults": (
        payload(amount=0, status="?"),
        0.0,
        "INVALID",
        "Invalid amount, Invalid status",
    ),
    "two nulls": (
        payload(location=None, customer_id=None),
        250.5,
        "INVALID",
        "Missing value: customer_id",
    ),
    "invalid and high": (
        payload(amount=200000, payment_method="BITCOIN"),
        200000.0,
        "INVALID",
        "Invalid payment method, High amount anomaly",
    ),
    "keys removed and added": (
        payload("status", "amount", extra=1),
        None,
        "SCHEMA_VIOLATION",
        "Missing fields: amount, status, Missing value: amount",
    ),
    "keys added": (
        payload(b=1, Z=None),
        250.5,
        "SCHEMA_VIOLATION",
        "Unexpected fields: Z, b",
    ),
    "trailing text": (
        VALID_PAYLOAD + " x",
        250.5,
        "SCHEMA_VIOLATION",
        "Malformed JSON",
    ),
    "trailing bracket": (
        VALID_PAYLOAD + "]",
        250.5,
        "SCHEMA_VIOLATION",
        "Malformed JSON",
    ),
    "two objects": (
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}]",
        250.5,
        "SCHEMA_VIOLATION",
        "Malformed JSON",
    ),
    "single quotes": (
        VALID_PAYLOAD.replace('"', "'"),
        250.5,
        "SCHEMA_VIOLATION",
        "Malformed JSON",
    ),
    "long number": (
        VALID_PAYLOAD.replace("250.5", "9" * 1200),
        math.inf,
        "ANOMALY",
        "High amount anomaly",
    ),
    "long fraction": (
        VALID_PAYLOAD.replace("250.5", "2.5" + "0" * 1200),
        2.5,
        "VALID",
        "",
    ),
    "long key": (
        payload(**{"k:{" * 20_000: [{"a": 1.5}]}),
        250.5,
        "SCHEMA_VIOLATION",
        "Unexpected fields: " + "k:{" * 20_000,
    ),
    "-Infinity": (payload(amount=-math.inf), -math.inf, "INVALID", "Invalid amount"),
    "+INF in a string": (
        json.dumps(VALID_TRANSACTION | {"location": "+INF"}, indent=1),
        250.5,
        "VALID",
        "",
    ),
    **{
        token: (VALID_PAYLOAD.replace("250.5", token), *MALFORMED_RESULT)
        for token in ("+INF", "-INF", "+Infinity")
    },
    "number as key": (VALID_PAYLOAD[:-1] + ", 12: 3}", *MALFORMED_RESULT),
    "cut off": (VALID_PAYLOAD[:-1], *MALFORMED_RESULT),
    "raw tab": (VALID_PAYLOAD.replace("Pune", "Pu\tne"), *MALFORMED_RESULT),
    "array": (f"[{VALID_PAYLOAD}]", *MALFORMED_RESULT),
    "scalar": ("3", *MALFORMED_RESULT),
    "null literal": ("null", *MALFORMED_RESULT),
    "empty": ("", *MALFORMED_RESULT),
    "no value": (None, *MALFORMED_RESULT),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = to_records(
        validate_messages(messages(spark, [case[0] for case in CASES.values()]))
    )
    return {row["raw_json"]: row for row in rows}


@pytest.fixture(scope="module")
def damaged_texts() -> list[str]:
    rng = random.Random(3)
    base_payloads = [
        VALID_PAYLOAD,
        payload(amount="7", location='a"\\'),
        payload(location=None, more=[{}]),
    ]
    fragments = [*'{}[]",:\\ \n\t7xé', "null", '"amount":', '"status":"A",', ""]
    payloads = set()
    while len(payloads) < 3000:
        text = rng.choice(base_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.choice([0, 0, 1, 9]) :]
            )
        payloads.add(text)
    return sorted(payloads)


@pytest.mark.parametrize("case", CASES)
def test_validation_returns_expected_verdict(verdicts, case):
    text, *expected = CASES[case]
    actual = tuple(
        verdicts[text][name] for name in ("amount", "quality_status", "quality_reason")
    )
    assert_same_tuples([actual], [tuple(expected)])


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    tokens = ["1.10", "1e400", "-0", "2E-3", "NaN", "7" * 1200, '{"a":[1.50,"2.50"]}']
    tokens += ["12345678901234567890.1", "12345678901234567890.2"]
    payloads = [VALID_PAYLOAD.replace('"T1"', token) for token in [*tokens, '"1.10"']]
    parsed_df = parse_payloads(messages(spark, payloads), ["transaction_id"])
    assert to_sorted_tuples(parsed_df, "msg_offset", "transaction_id") == list(
        enumerate([*tokens, "1.10"])
    )


def test_schema_check_matches_strict_parser(spark, damaged_texts):
    actual = to_sorted_tuples(
        with_schema_error(messages(spark, damaged_texts)), "raw_json", "schema_error"
    )
    assert_same_tuples(
        actual, [(text, naive.schema_error(text)) for text in damaged_texts]
    )


@pytest.mark.parametrize(
    "fields", [naive.FIELDS, ("transaction_id",), ("amount",), ("status",)]
)
def test_selected_fields_match_reference_parser(spark, damaged_texts, fields):
    actual = to_sorted_tuples(
        parse_payloads(messages(spark, damaged_texts), fields), "raw_json", *fields
    )
    field_indices = [naive.FIELDS.index(name) for name in fields]
    expected = [
        (text, *(naive.fields(text)[index] for index in field_indices))
        for text in damaged_texts
    ]
    assert_same_tuples(actual, expected)


def test_simple_payloads_bypass_json_parser(spark, monkeypatch):
    def stub_read_fields(_, fields):
        return read_fields(F.lit("{}"), fields)

    monkeypatch.setattr("dqstream.functions.payload.read_fields", stub_read_fields)
    payloads = [
        VALID_PAYLOAD,
        json.dumps(VALID_TRANSACTION, separators=(",", ":")),
        payload(amount=-5, status=""),
    ]
    payloads += [payload(amount=0.1 + 0.2, location="$1 [a-z]^&& {1.50}, ~")]
    fields = naive.FIELDS[::-1]
    actual = to_sorted_tuples(
        parse_payloads(messages(spark, payloads), fields), *fields
    )
    assert_same_tuples(actual, [naive.fields(text)[::-1] for text in payloads])


def test_schema_check_uses_fast_path_for_flat_objects(spark, monkeypatch):
    monkeypatch.setattr(
        "dqstream.functions.payload.read_fenced", lambda _: read_fenced(F.lit(""))
    )
    payloads = [
        payload("status"),
        payload(extra=True),
        payload(amount=None, location='é "a"'),
    ]
    payloads += [
        json.dumps(VALID_TRANSACTION, indent=2, sort_keys=True),
        VALID_PAYLOAD[:-1] + ', "amount": 9}',
    ]
    actual = to_sorted_tuples(
        with_schema_error(messages(spark, payloads)), "raw_json", "schema_error"
    )
    assert_same_tuples(actual, [(text, naive.schema_error(text)) for text in payloads])


def test_payload_serialization_round_trips(spark):
    overrides = [
        dict.fromkeys(VALID_TRANSACTION),
        {"amount": -math.inf, "customer_id": '"amount":"NaN"'},
        {"location": 'a "b" \\ \n\r\x00\N{LINE SEPARATOR} \U0001f3d9', "status": ""},
        *(
            {"amount": amount}
            for amount in (0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 2e23)
        ),
    ]
    transactions_df = make_df(
        spark,
        TRANSACTION_SCHEMA,
        [VALID_TRANSACTION | override for override in overrides],
    )
    for row in to_records(
        transactions_df.withColumn("raw_json", transaction_payload())
    ):
        text = row.pop("raw_json")
        assert "\n" not in text
        assert list(json.loads(text).items()) == list(row.items())


def test_completeness_distinguishes_missing_value_categories(spark):
    payloads = [payload("location"), VALID_PAYLOAD[:-1]]
    payloads += [
        payload(location=value) for value in (None, 7, ["a"], "", "  ", "\t", "7")
    ]
    profile_df = compute_field_completeness(messages(spark, payloads)).filter(
        "field_name = 'location'"
    )
    assert to_sorted_tuples(profile_df) == [(0, "location", 1, 1, 2, 2, 2)]
