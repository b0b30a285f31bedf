"""Small, fully synthetic input tables that cover edge cases.

The data conforms to the schemas but is otherwise adversarial: one hot id has a third of the
messages, arrival times tie and are out of order across batches, and values fall exactly on the
thresholds the jobs use.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dqstream.forest.store import MODELS, NODES
from dqstream.schemas import BRONZE_SCHEMA, ENVELOPE_SCHEMA, SILVER, Columns
from dqstream.settings import DEFAULT_RATES
from dqstream.sources.tables import INPUT_TABLES
from tests.naive import FIELDS, NaiveForest

START_TIME = datetime(2025, 2, 28, 21, tzinfo=UTC)
BATCH_IDS = (0, 1, 2, 5, 6, 10, 11)
VALID_TRANSACTION = {
    "transaction_id": "T1",
    "customer_id": "C1",
    "amount": 250.5,
    "payment_method": "UPI",
    "location": "Pune",
    "transaction_timestamp": "2025-02-28T21:00:00+00:00",
    "status": "SUCCESS",
}

_OPTIONAL_MODEL_COLUMNS = ("segment", "segment_by", "features", "feature_no")
TABLE_SCHEMAS = INPUT_TABLES | {
    table: {
        name: dtype
        for name, dtype in columns.items()
        if name not in _OPTIONAL_MODEL_COLUMNS
    }
    for table, columns in {"forest_models": MODELS, "forest_nodes": NODES}.items()
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_VALUES = {
    "transaction_id": [None, "", " T1", "t1"],
    "customer_id": [None, "", "c1"],
    "amount": [
        None,
        0.0,
        -5.0,
        100.0,
        5000.0,
        100000.0,
        100000.01,
        math.nan,
        math.inf,
        -math.inf,
    ],
    "payment_method": [
        None,
        "",
        "upi",
        " CARD\N{NO-BREAK SPACE}",
        "BITCOIN",
        "up\u0131",
    ],
    "location": [None, " ", "Z\u00fcrich", "\U0001f3d9", 'a "b" \\ c\n'],
    "transaction_timestamp": [
        *(None, "soon", "2025-02-30T00:00:00Z", "2025-03-01T00:00:00"),
        *(
            "0001-01-02T00:30:00Z",
            "1582-10-10T10:10:10.1+01:00",
            "9999-12-30T23:59:59Z",
        ),
    ],
    "status": [None, "failed ", "UNKNOWN"],
}
_VERDICTS = [
    ("INVALID", "Missing value: amount, Invalid status"),
    ("ANOMALY", "High amount anomaly, Isolation Forest anomaly"),
    ("ANOMALY", "isolation forest ANOMALY"),
    ("DUPLICATE", "Duplicate transaction_id, Isolation  Forest anomaly"),
    ("SCHEMA_VIOLATION", "Missing fields: amount, status, Missing value: amount"),
    ("valid", None),
    (None, "Malformed JSON"),
]


def payload(*omitted_keys: str, **overrides) -> str:
    """Return the valid transaction as JSON, with the given keys omitted and overrides applied."""
    items = (VALID_TRANSACTION | overrides).items()
    return json.dumps({key: value for key, value in items if key not in omitted_keys})


def make_envelope(offset: int, **overrides) -> dict:
    """Build a message envelope timestamped ``offset`` seconds after ``START_TIME``."""
    defaults = ("sales", 0, offset, START_TIME + timedelta(seconds=offset))
    return dict(zip(ENVELOPE_SCHEMA, defaults)) | overrides


def make_arrow_table(columns: Columns, rows: list[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, columns: Columns, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def messages(spark: SparkSession, *batches: list[str | None]) -> DataFrame:
    """Build a Bronze DataFrame with consecutive offsets from one list of payloads per batch."""
    payloads = [
        (batch_id, text) for batch_id, batch in enumerate(batches) for text in batch
    ]
    rows = [
        make_envelope(i, batch_id=batch, raw_json=text)
        for i, (batch, text) in enumerate(payloads)
    ]
    return make_df(spark, BRONZE_SCHEMA, rows)


def silver(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a Silver DataFrame, filling missing fields with valid defaults."""
    defaults = VALID_TRANSACTION | {"quality_status": "VALID", "quality_reason": ""}
    return make_df(
        spark, SILVER, [defaults | make_envelope(i) | row for i, row in enumerate(rows)]
    )


def make_rule_file(rates: dict = DEFAULT_RATES, **overrides) -> str:
    """Return a valid rule file as JSON, with the given business rule overrides applied."""
    rules = {
        "min_transaction_amount": 100,
        "max_transaction_amount": 5000,
        "valid_payment_methods": ["UPI", "CARD", "UPI"],
        "valid_statuses": ["SUCCESS", "UNKNOWN"],
    }
    return json.dumps(
        {"quality_injection_rates": rates, "business_rules": rules | overrides}
    )


def named(table: str, rows: list[tuple]) -> list[dict]:
    """Convert tuples in an input table's column order to dicts keyed by column name."""
    return [dict(zip(TABLE_SCHEMAS[table], row, strict=True)) for row in rows]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    bronze_rows = _bronze(rng)
    return {
        "txn_feed": _make_feed(rng),
        "bronze_archive": bronze_rows,
        "silver_history": _make_silver(rng, bronze_rows),
        "metrics_history": _make_metrics(rng),
        "clean_transactions": [
            VALID_TRANSACTION | {"transaction_id": f"N{i}", "location": location}
            for i, location in enumerate(_EDGE_CASE_VALUES["location"][1:] * 100)
        ],
        "rule_configs": _make_rule_files(),
        "events": _make_events(rng),
        **make_saved_models(),
    }


def make_saved_models() -> dict[str, list[dict]]:
    """Build model tables for four forests: one is a single leaf, one is deep, two share a save time."""
    rng = random.Random(5)
    amounts = [(rng.lognormvariate(7, 1),) for _ in range(300)]
    deep_tree = {2**depth - 1: (0, 100.0 * depth, 41 - depth) for depth in range(1, 40)}
    deep_tree |= {2 * node_no: (0, None, 1) for node_no in deep_tree} | {
        2**40 - 1: (0, None, 1)
    }
    forests = {
        2: (NaiveForest([{1: (0, None, 2)}], 2), 0.4, 13),
        3: (NaiveForest([deep_tree], 40), 0.7, 30),
        4: (NaiveForest.grow(amounts, 3, 16), 0.53, 30),
        9: (NaiveForest.grow(amounts, 10, 64), 0.58, 20),
    }
    models, nodes = [], []
    for model_id, (forest, threshold, hours) in forests.items():
        saved_at = START_TIME + timedelta(hours=hours)
        models.append(
            (model_id, saved_at, len(forest.trees), forest.sample_size, threshold)
        )
        nodes += [
            (model_id, tree_no, node_no, split is None, split or 0.0, n_samples)
            for tree_no, tree in enumerate(forest.trees)
            for node_no, (_, split, n_samples) in tree.items()
        ]
    return {
        "forest_models": named("forest_models", models),
        "forest_nodes": named("forest_nodes", nodes),
    }


def _make_transaction(rng: random.Random, arrival: datetime) -> dict:
    lag = timedelta(minutes=rng.choice([0, 0, 10, 60, 70, 600, -20]))
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 330, -1080])))
    row = {
        "transaction_id": "T1" if rng.random() < 1 / 3 else f"T{rng.randrange(500)}",
        "customer_id": f"C{rng.choice([1, 1, 2, 3, 4, 5])}",
        "amount": round(rng.lognormvariate(7, 1), rng.choice([2, 2, -2])),
        "payment_method": rng.choice(["UPI", "CARD", "NETBANKING", "CASH"]),
        "location": rng.choice(["Pune", "Delhi"]),
        "transaction_timestamp": (arrival - lag).astimezone(tz).isoformat(),
        "status": rng.choice(["SUCCESS", "FAILED", "PENDING"]),
    }
    edge_case_fields = [name for name in FIELDS if rng.random() < 0.1]
    return row | {
        name: rng.choice(_EDGE_CASE_VALUES[name]) for name in edge_case_fields
    }


def _make_raw_json(rng: random.Random, arrival: datetime) -> str | None:
    row = _make_transaction(rng, arrival)
    text = json.dumps(row, ensure_ascii=rng.random() < 0.5)
    # Deliberately corrupted variants of the payload.
    corrupted = [
        payload(rng.choice(FIELDS), **row),
        payload("amount", **row, Amount=1),
        payload(**row, **{"High amount anomaly": {"amount": 1}, "\u00e9": None}),
        payload(**row | {"amount": rng.choice(["12.5", "200000", "-1", True, [1]])}),
        payload(**row | {"location": {"town": [1, "a"]}, "customer_id": 7}),
        text[:-1] + ', "amount": 9}',
        f" {text}\n",
        text + " and more",
        text[: rng.randrange(len(text))],
        f"[{text}]",
        payload(transaction_id=row["transaction_id"]).replace('"', "'"),
        rng.choice([None, "", "{}", "3", "null"]),
    ]
    return rng.choice(corrupted) if rng.random() < 0.2 else text


def _make_feed(rng: random.Random) -> list[dict]:
    rows = []
    for batch_id in BATCH_IDS:
        partitions = [("sales", 0), ("sales", 1), ("refunds", 0)][
            : 3 if batch_id < 6 else 2
        ]
        for topic, partition in partitions:
            for i in range(rng.choice([1, 40, 70])):
                time_slot = (
                    15 * batch_id
                    + rng.randrange(30)
                    - (80 if rng.random() < 0.05 else 0)
                )
                jitter = rng.choice([0, 0, 0, 1, -1])
                arrival = START_TIME + timedelta(
                    minutes=10 * time_slot, microseconds=jitter
                )
                text = _make_raw_json(rng, arrival)
                envelope = (topic, partition, 2**33 + 100 * batch_id + i, arrival)
                message = {
                    "msg_key": rng.choice(["C1", "C1", "C2", "C3", "", None]),
                    "msg_value": None if text is None else text.encode(),
                    "batch_id": batch_id,
                }
                rows.append(dict(zip(ENVELOPE_SCHEMA, envelope)) | message)
    return rng.sample(rows, len(rows))


def _bronze(rng: random.Random) -> list[dict]:
    rows = []
    for partition in range(2):
        for boundary in (20, 2**12, 2**24, 2**36):
            for offset in rng.sample(range(boundary - 10, boundary + 10), 16):
                arrival = START_TIME - timedelta(hours=rng.randrange(72))
                content = {
                    "raw_json": _make_raw_json(rng, arrival),
                    "batch_id": rng.randrange(3),
                }
                rows.append(
                    dict(zip(ENVELOPE_SCHEMA, ("sales", partition, offset, arrival)))
                    | content
                )
    return rows + rng.choices(rows, k=30) + [rows[0]] * 60


def _make_silver(rng: random.Random, bronze_rows: list[dict]) -> list[dict]:
    def make_row(envelope: dict) -> dict:
        verdict = ("VALID", "") if rng.random() < 0.7 else rng.choice(_VERDICTS)
        return (
            envelope
            | _make_transaction(rng, START_TIME)
            | dict(zip(list(SILVER)[7:], verdict))
        )

    hours_ago = [
        24 * day + hour for day in (0, 1, 2, 7, 8, 20) for hour in (-3, 0, 9, 20.5)
    ]
    envelopes = [
        {name: row[name] for name in ENVELOPE_SCHEMA} for row in bronze_rows[:40]
    ] + [
        make_envelope(
            1000 + i, msg_timestamp=START_TIME - timedelta(hours=rng.choice(hours_ago))
        )
        for i in range(360)
    ]
    rows = [
        make_row(envelope)
        for envelope in envelopes + rng.choices(envelopes[30:60], k=60)
    ]
    flagged_duplicates = [
        replayed | {"quality_status": "DUPLICATE"} for replayed in rng.sample(rows, 20)
    ]
    return rows + flagged_duplicates + rng.choices(rows, k=20)


def _make_metrics(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(70):
        logged_at = START_TIME + timedelta(
            minutes=30 * rng.randrange(80), microseconds=rng.randrange(2)
        )
        valid_count = rng.choice([0, 2, 3, 3, 4])
        failure_counts = rng.choices(range(3), k=4)
        rows.append(
            (logged_at.isoformat(), 4, valid_count, *failure_counts, 25.0 * valid_count)
        )
    return named("metrics_history", rows + rng.choices(rows, k=15))


def _make_rule_files() -> list[dict]:
    files = [
        (5, make_rule_file()),
        (9, make_rule_file()[:-9]),
        (12, make_rule_file(min_transaction_amount=6000)),
        (15, make_rule_file(max_transaction_amount=1e9)),
        (15, make_rule_file(valid_payment_methods=[], min_transaction_amount=-10)),
        (20, make_rule_file(valid_statuses="SUCCESS", max_transaction_amount="5000")),
        (
            26,
            make_rule_file({"normal": "1", "Anomaly": 1}, min_transaction_amount=5000),
        ),
        (28, "[]"),
    ]
    return [
        {
            "config_id": i,
            "valid_from": START_TIME + timedelta(hours=hours),
            "config_json": text,
        }
        for i, (hours, text) in enumerate(files)
    ]


def _make_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_id": rng.choice([0, rng.randrange(150), rng.randrange(150)]),
            "ts": datetime(2024, 1, 1) + timedelta(hours=6 * rng.randrange(12)),
            "user_id": rng.randrange(9),
            "event_type": rng.choice(
                ["click", "view", "purchase", "signup", "Click", ""]
            ),
            "value": rng.choice(
                [0, -1, 300, math.nan, math.inf, *[rng.random() * 400] * 9]
            ),
            "props": "",
        }
        for _ in range(200)
    ]
    for row in rows[:50]:
        row[rng.choice(list(row)[1:])] = None
    return rows + rng.choices(rows, k=20)
