"""Test that pseudonyms are valid, consistent, one-to-one, reversible and computed natively in Spark."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from dqstream.llm.feistel import Feistel
from dqstream.llm.pseudonyms import pseudonymize, depseudonymize_text
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, documents, make_edge_case_rows
from tests.support import sort_rows, physical_plan, read_input_rows, to_sorted_tuples

# The secret and all PII in this file are synthetic test data.
SECRET = "made-up secret"
CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
IBANS = [
    "DE89370400440532013000",
    "DE89 3704 0044 0532 0130 00",
    "GB82WEST12345698765432",
]
PHONES = ["+1 (437) 555-0189", "437-555-0189", "+14375550189", "+44 20 7946 0958"]
IP_ADDRESSES = ["192.0.2.17", "203.0.113.255"]
DATES = ["2024-02-29", "29.02.2024", "02/29/2024", "1900-01-01", "2099-12-31"]
EMAILS = ["sam.30@mail.example.com", "SAM.30@MAIL.EXAMPLE.COM", "éloi+x@example.org"]
PII_VALUES = [*CARDS, *IBANS, *PHONES, *IP_ADDRESSES, *DATES, *EMAILS, "123-45-6789"]
PII_NEAR_MISSES = (
    "4111111111111112, DE88370400440532013000, 666-12-3456, 123-00-4567, 256.1.1.1, 01.2.3.4, "
    "1.2.3.4.5, 2023-02-29, 1899-12-31, 13/13/2020, x4111111111111111, 0.4111111111111111, "
    "version 2.0. a@b"
)


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def format_mask(value: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    docs = documents(
        spark, [(doc_id, f"see: {value}!") for doc_id, value in enumerate(PII_VALUES)]
    )
    rows = to_sorted_tuples(
        pseudonymize(docs, SECRET), "doc_id", "text", "n_pseudonyms"
    )
    assert {count for _, _, count in rows} == {1}
    return {
        PII_VALUES[doc_id]: text.removeprefix("see: ").removesuffix("!")
        for doc_id, text, _ in rows
    }


def test_replaces_every_value_and_preserves_format(pseudonyms):
    assert all(
        new != old and format_mask(new) == format_mask(old)
        for old, new in pseudonyms.items()
    )


def test_pseudonyms_pass_format_validation(pseudonyms):
    for card in CARDS:
        reversed_digits = enumerate(map(int, reversed(digits(pseudonyms[card]))))
        assert (
            sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in reversed_digits)
            % 10
            == 0
        )
    for iban in (pseudonyms[value].replace(" ", "") for value in IBANS):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(ipaddress.IPv4Address(pseudonyms[address]) for address in IP_ADDRESSES)
    assert all(
        1900 <= date.fromisoformat(pseudonyms[date_str]).year <= 2099
        for date_str in DATES[3:]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for variants in (CARDS[:3], IBANS[:2], PHONES[:3]):
        assert len({digits(pseudonyms[value])[-10:] for value in variants}) == 1
    date_formats = zip(DATES, ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y"))
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date_str], fmt)
                for date_str, fmt in date_formats
            }
        )
        == 1
    )
    assert pseudonyms[EMAILS[0]] == pseudonyms[EMAILS[1]].lower()


def test_same_secret_produces_same_pseudonyms_in_long_text(spark, pseudonyms):
    filler = "word " * 50_000
    docs = documents(spark, [(1, filler + "; ".join(PII_VALUES))])
    expected = filler + "; ".join(pseudonyms[value] for value in PII_VALUES)
    assert to_sorted_tuples(pseudonymize(docs, SECRET), "text", "n_pseudonyms") == [
        (expected, len(PII_VALUES))
    ]
    assert pseudonymize(docs, "another made-up secret").first().text != expected


def test_edge_case_rows_and_pii_near_misses_are_unchanged(spark):
    rows = [*make_edge_case_rows(), (50, PII_NEAR_MISSES), (51, "7" * 100_000)]
    result = pseudonymize(
        documents(spark, rows).withColumn("n_pseudonyms", F.lit("x")), SECRET
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_pseudonyms",
    ]
    assert to_sorted_tuples(result, "doc_id", "text", "n_pseudonyms") == sort_rows(
        (*row, 0) for row in rows
    )


def test_depseudonymize_restores_original_text(spark, medium_dir):
    texts = [
        row["text"] for row in read_input_rows(medium_dir, "documents")
    ] + PII_VALUES
    texts += [f"{area:03}-01-0001" for area in range(1, 900, 7)]
    texts += [str(date(1900, 1, 1) + timedelta(days)) for days in range(0, 73_049, 499)]
    pseudonymized_df = pseudonymize(documents(spark, enumerate(texts)), SECRET)
    restored_df = pseudonymized_df.select(
        "doc_id", depseudonymize_text(F.col("text"), SECRET)
    )
    assert to_sorted_tuples(restored_df) == list(enumerate(texts))


def test_feistel_network_permutes_entire_domain(spark):
    domain_df = spark.range(7 * 10 * 3).selectExpr(
        "array(id % 7, id DIV 7 % 10, id DIV 70) AS old"
    )
    permuted_col = Feistel(SECRET).permute(
        F.col("old"), F.lit([7, 10, 3]), F.lit("tweak")
    )
    pairs = to_sorted_tuples(domain_df.withColumn("new", permuted_col))
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 8


def test_physical_plan_has_no_python_udf_or_shuffle(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", physical_plan(pseudonymize(docs, SECRET))
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), SECRET).count() == 0
