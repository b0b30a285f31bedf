"""Table schemas, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

# The fields of a valid payload, in the order in which missing values are reported.
TRANSACTION_SCHEMA = {
    "transaction_id": "string",
    "customer_id": "string",
    "amount": "double",
    "payment_method": "string",
    "location": "string",
    "transaction_timestamp": "string",
    "status": "string",
}
VERDICT_SCHEMA = {"quality_status": "string", "quality_reason": "string"}
MESSAGE_KEY = {"topic": "string", "msg_partition": "int", "msg_offset": "bigint"}
ENVELOPE_SCHEMA = MESSAGE_KEY | {"msg_timestamp": "timestamp"}
BATCH_SCHEMA = {"batch_id": "bigint"}

FEED_SCHEMA = (
    ENVELOPE_SCHEMA | {"msg_key": "string", "msg_value": "binary"} | BATCH_SCHEMA
)
BRONZE_SCHEMA = ENVELOPE_SCHEMA | {"raw_json": "string"} | BATCH_SCHEMA
QUALITY_RESULTS_SCHEMA = TRANSACTION_SCHEMA | VERDICT_SCHEMA
SILVER = QUALITY_RESULTS_SCHEMA | ENVELOPE_SCHEMA

# The transaction columns displayed in previews and report listings.
LISTING_SCHEMA = {
    name: dtype
    for name, dtype in QUALITY_RESULTS_SCHEMA.items()
    if name != "transaction_timestamp"
}

METRIC_COUNTS_SCHEMA = {
    "total_records": "bigint",
    "valid_records": "bigint",
    "invalid_records": "bigint",
    "duplicate_records": "bigint",
    "schema_violations": "bigint",
    "anomalies": "bigint",
}
METRICS_SCHEMA = (
    {"metric_timestamp": "string"} | METRIC_COUNTS_SCHEMA | {"quality_score": "double"}
)

RULE_FILES_SCHEMA = {
    "config_id": "bigint",
    "valid_from": "timestamp",
    "config_json": "string",
}

EVENTS_SCHEMA = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
