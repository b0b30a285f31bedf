"""Parse the ``raw_json`` payload into columns."""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqstream.functions import payload
from dqstream.schemas import TRANSACTION_SCHEMA, Columns

# Matches Spark's string form of a number it may have altered, or of a value that may contain one.
# Checking the first character skips the regex for most strings.
_NUMBER_START_CHARS = '-0123456789"[{'
_HAS_NUMBER_PATTERN = r'\A(?:-?[0-9]++\.[0-9]|0\z|"(?:NaN|-?Infinity)"\z|[\[{])'


def with_payload_keys(messages: DataFrame) -> DataFrame:
    """Add ``usual_layout`` and ``payload_keys``, which is null for a malformed payload."""
    raw_json = F.col("raw_json")
    has_expected_layout = F.col("usual_layout")
    keys = F.when(has_expected_layout, payload.expected_keys()).otherwise(
        payload.distinct_keys(raw_json)
    )
    layout_df = messages.withColumn(
        "usual_layout", payload.matches_expected_layout(raw_json)
    )
    return layout_df.withColumn("payload_keys", keys)


def with_schema_error(messages: DataFrame) -> DataFrame:
    """Add ``schema_error``, which is null for one JSON object with exactly the expected keys."""
    error = _schema_error(F.col("raw_json")).alias("schema_error")
    return messages.select(*messages.columns, payload.evaluate_once(error))


def parse_payloads(
    messages: DataFrame, fields: Iterable[str] = TRANSACTION_SCHEMA
) -> DataFrame:
    """Parse the given transaction fields into columns. Requesting fewer fields is cheaper.

    A payload that is not a JSON object yields all nulls. A non-numeric amount becomes null without
    affecting the other fields.

    Most payloads take a fast path that extracts fields directly from the string. Spark's JSON
    parser handles nearly all the rest. If it reports an error that may not be a syntax error, or
    returns what may be a rounded number, the payload is reparsed losslessly.
    """
    schema = {name: TRANSACTION_SCHEMA[name] for name in fields}
    raw_json = F.col("raw_json")
    values = F.coalesce(
        payload.extract_simple_fields(raw_json, schema), _parse_fields(raw_json, schema)
    )
    # As in ``evaluate_once``, the generator stops Spark from inlining the parse into filters.
    return messages.select(*messages.columns, F.inline(F.array(values)))


def parse_with_schema_error(messages: DataFrame) -> DataFrame:
    """Combine ``with_schema_error`` and ``parse_payloads`` in a single pass over the payloads.

    A fast-path match already proves that the keys are correct, so it skips the schema check.
    """
    raw_json = F.col("raw_json")

    def parse_with_fallback(simple_fields: Column) -> Column:
        return F.struct(
            F.when(F.isnull(simple_fields), _schema_error(raw_json)).alias(
                "schema_error"
            ),
            F.coalesce(
                simple_fields, _parse_fields(raw_json, TRANSACTION_SCHEMA)
            ).alias("_fields"),
        )

    result = payload.let(
        payload.extract_simple_fields(raw_json, TRANSACTION_SCHEMA), parse_with_fallback
    )
    parsed_df = messages.select(*messages.columns, F.inline(F.array(result)))
    return parsed_df.select("*", "_fields.*").drop("_fields")


def _schema_error(raw_json: Column) -> Column:
    error = payload.let(payload.distinct_keys(raw_json), payload.schema_error)
    return F.when(payload.matches_expected_layout(raw_json), None).otherwise(error)


def _parse_fields(raw_json: Column, schema: Columns) -> Column:
    def reparse_if_needed(parsed: Column) -> Column:
        parse_failed = F.isnotnull(parsed[payload.UNPARSED])
        needs_reparse = parse_failed & (
            F.octet_length(raw_json) >= payload.LONG_PAYLOAD_BYTES
        )
        for name, dtype in schema.items():
            value = parsed[name]
            if dtype == "string":
                may_be_number = F.lit(_NUMBER_START_CHARS).contains(value.substr(1, 1))
                needs_reparse |= may_be_number & value.rlike(_HAS_NUMBER_PATTERN)
            else:
                needs_reparse |= parse_failed | (F.abs(value) == math.inf)
        parsed_fields = F.when(~parse_failed, parsed.dropFields(payload.UNPARSED))
        return F.when(needs_reparse, _parse_fields_exact(raw_json, schema)).otherwise(
            parsed_fields
        )

    return payload.let(payload.read_fields(raw_json, schema), reparse_if_needed)


def _parse_fields_exact(raw_json: Column, schema: Columns) -> Column:
    converters = {"string": payload.exact_text, "double": payload.exact_number}

    def parse_with_sentinel(sentinel: Column) -> Column:
        def convert_fields(parsed: Column) -> Column:
            values = (
                converters[dtype](parsed[name], sentinel).alias(name)
                for name, dtype in schema.items()
            )
            return F.when(F.isnull(parsed[payload.UNPARSED]), F.struct(*values))

        return payload.let(
            payload.parse_preserving_numbers(raw_json, sentinel, schema), convert_fields
        )

    return payload.let(payload.hash_sentinel(raw_json), parse_with_sentinel)
