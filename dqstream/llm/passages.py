"""Find and remove passages that are exact or near duplicates of those in an earlier document.

1. Group each text's passages into runs that share a min-hash signature, using compact windows.
2. Join each run to the first run in the corpus with the same signature. This is linear in the
   number of documents that share a passage.
3. Verify each passage in the run against the aligned passage in that first run.
4. The first run may contain only a fragment or a variant, masking matches between later passages.
   When a passage fails verification, index the shingles of all runs with its signature, matched or
   not. Any match must contain the passage's first shingle, its last, and one of its few rarest.
   Probe the index with a composite key of all three, so a common shingle alone yields no
   candidates. Compare against earlier candidates until the passage is removed or none remain.

A passage is therefore removed if it matches any earlier passage that shares a signature with it.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.llm.arrays import compress_texts, decompress_texts, slices
from dqstream.llm.frames import (
    DOCUMENT_KEY,
    checkpointed,
    select_keyed_texts,
    checkpoint_with_cleanup,
)
from dqstream.llm.hash_filter import HashFilter
from dqstream.llm.passage_rule import TILE_SIZE, TILE_ID_SPACE, PassageRule
from dqstream.llm.words import Words
from dqstream.operators.skew import broadcast_summary_if_small

_SPAN_FIELDS = ("start", "end", "source_id")
_TILE_COLUMNS = ["doc_id", "tile"]
_SOURCE_COLUMNS = ["source_id", "source_tile"]
_SOURCE_KEY = "xxhash64(source_id, source_tile)"
_RUNS_SCHEMA = "runs array<struct<first: bigint, last: bigint, key: bigint>>"
_PROBES_SCHEMA = (
    "runs array<struct<first: bigint, last: bigint, key: bigint, "
    "head: bigint, tail: bigint, rare: bigint>>"
)
_MATCHES_SCHEMA = (
    "doc_id bigint, tile bigint, text_hash bigint, first_word bigint, source_id bigint, "
    "spans array<struct<first: bigint, last: bigint>>"
)
# A key's postings are searched in rounds, each larger than the last by roughly this factor.
_ROUND_GROWTH_FACTOR = 16


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ``doc_id``.

    Returns each row's ``doc_id`` and deduplicated ``text``. ``spans`` lists the removed ranges as
    zero-based word offsets with ``end`` exclusive. A span's ``source_id`` is the earliest document
    found to share part of it. ``n_words`` is the original word count and ``removed_words`` is the
    number removed. Texts are searched in full regardless of length. A removed passage can still be
    the source for later ones.

    Texts that are null, empty or shorter than a passage, and rows with a null ID, are returned
    unchanged. Repeats within a document or across rows with the same ID are kept. Duplicate rows
    get identical results. Other columns are ignored, and empty input produces empty output.
    """

    def collect_spans() -> DataFrame:
        sorted_spans = F.sort_array(F.collect_set(F.struct(*_SPAN_FIELDS)))
        return (
            find_repeated_passages(docs, rule)
            .groupBy(*DOCUMENT_KEY)
            .agg(sorted_spans.alias("spans"))
        )

    schema = (
        "doc_id bigint, text string, n_words bigint, removed_words bigint, "
        "spans array<struct<start: bigint, end: bigint, source_id: bigint>>"
    )
    doc_spans = checkpoint_with_cleanup(docs.sparkSession, collect_spans)
    return (
        select_keyed_texts(docs)
        .join(doc_spans, DOCUMENT_KEY, "left")
        .mapInArrow(_cut, schema)
    )


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Find word ranges (``start``, ``end``) duplicated from ``source_id``. Ranges may overlap."""
    texts = select_keyed_texts(docs).filter("doc_id IS NOT NULL")
    pairs = checkpoint_with_cleanup(
        docs.sparkSession, lambda: _candidate_pairs(texts, rule)
    )
    tiles = checkpointed(_build_tiles(texts, pairs, rule))
    cross_doc_pairs = pairs.filter("source_id < doc_id").withColumn(
        "source_key", F.expr(_SOURCE_KEY)
    )
    verified = checkpointed(
        _compared(
            cross_doc_pairs, tiles, rule.verify, f"{_MATCHES_SCHEMA}, {_RUNS_SCHEMA}"
        )
    )
    matches = [
        verified.drop("runs"),
        *_find_missed_repeats(verified, pairs, tiles, rule),
    ]
    return (
        reduce(DataFrame.union, matches)
        .selectExpr("*", "inline(spans)")
        .selectExpr(
            *DOCUMENT_KEY,
            "first_word + first AS start",
            f"first_word + last + {rule.words} AS end",
            "source_id",
        )
    )


def _candidate_pairs(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the tile pairs that share a compact-window signature."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            if len(tiles := rule.tiles(batch)):
                yield rule.signatures(tiles)

    band_fields = (
        f"signatures_{n} array<bigint>, lasts_{n} array<smallint>"
        for n in range(rule.bands)
    )
    signatures = checkpointed(
        texts.mapInArrow(
            compute_signatures, f"doc_id bigint, tile bigint, {', '.join(band_fields)}"
        )
    )
    # Process bands sequentially so that only one band's shuffle is on disk at a time.
    bands = [
        checkpointed(_with_sources(_explode_runs(signatures, band)))
        for band in range(rule.bands)
    ]
    return _group_by_tile_pair(reduce(DataFrame.union, bands))


def _explode_runs(signatures: DataFrame, band: int) -> DataFrame:
    """Return one row per passage run, with its ``signature`` and ``first`` and ``last`` starts."""
    return signatures.selectExpr(
        "*", f"posexplode(signatures_{band}) AS (n, signature)"
    ).selectExpr(
        "doc_id",
        "tile",
        f"coalesce(get(lasts_{band}, n - 1) + 1, 0) AS first",
        f"lasts_{band}[n] AS last",
        f"{band}L AS band",
        "signature",
    )


def _with_sources(runs: DataFrame) -> DataFrame:
    """Join runs whose signature occurs in multiple documents to the first run with that signature.

    ``run`` packs five base-``TILE_SIZE`` digits into one integer: the band, the run's first and
    last start positions, and the source run's first and last start positions.
    """
    tile_stride = TILE_SIZE**2
    packed_runs = runs.selectExpr(
        "signature",
        "doc_id",
        f"((band * {TILE_ID_SPACE} + tile) * {TILE_SIZE} + first) * {TILE_SIZE} + last",
    ).toDF("signature", "doc_id", "place")
    source_runs = checkpointed(
        packed_runs.groupBy("signature")
        .agg(
            F.min("doc_id").alias("source_id"),
            F.min_by("place", "doc_id").alias("source_place"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("source_id < last_id")
        .drop("last_id")
    )
    run_expr = f"place DIV {tile_stride * TILE_ID_SPACE} * {tile_stride} + place % {tile_stride}"
    return packed_runs.join(source_runs, "signature").selectExpr(
        "doc_id",
        f"place DIV {tile_stride} % {TILE_ID_SPACE} AS tile",
        "source_id",
        f"source_place DIV {tile_stride} % {TILE_ID_SPACE} AS source_tile",
        f"({run_expr}) * {tile_stride} + source_place % {tile_stride} AS run",
    )


def _group_by_tile_pair(shared_runs: DataFrame) -> DataFrame:
    runs = F.sort_array(F.collect_set("run")).alias("runs")
    return shared_runs.groupBy("doc_id", "tile", *_SOURCE_COLUMNS).agg(runs)


def _having(rows: DataFrame, pairs: DataFrame, *keys: str) -> DataFrame:
    """Semi-join ``rows`` to ``pairs`` on ``keys``."""
    return rows.join(
        broadcast_summary_if_small(checkpointed(pairs.select(*keys).distinct())),
        list(keys),
    )


def _build_tiles(texts: DataFrame, pairs: DataFrame, rule: PassageRule) -> DataFrame:
    """Build tiles for the documents in ``pairs``, including sources, which pair with themselves.

    Tile texts are compressed because a comparison keeps several copies on disk at once.
    """

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield _recode_columns(rule.tiles(batch), compress_texts, "text")

    schema = (
        "doc_id bigint, tile bigint, text_hash bigint, first_word bigint, text binary"
    )
    return (
        _having(texts, pairs, "doc_id").mapInArrow(split_into_tiles, schema).distinct()
    )


def _map_in_slices(
    rows: DataFrame, func: Callable, layout: str, *columns: str, **limits
) -> DataFrame:
    """Apply ``func`` to Arrow batches, sliced to keep ``columns`` within ``limits``."""
    return rows.mapInArrow(
        lambda batches: map(func, slices(batches, *columns, **limits)), layout
    )


def _recode_columns(
    batch: pa.RecordBatch, recode: Callable, *columns: str
) -> pa.RecordBatch:
    for name in columns:
        batch = batch.set_column(
            batch.schema.get_field_index(name), name, recode(batch[name])
        )
    return batch


def _map_decompressed_texts(
    rows: DataFrame, func: Callable, layout: str, *text_columns: str
) -> DataFrame:
    """Decompress ``text_columns`` and apply ``func`` to batches sliced by decompressed size."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressed = (
            _recode_columns(batch, decompress_texts, *text_columns)
            for batch in slices(batches, *text_columns)
        )
        return map(func, slices(decompressed, *text_columns, size=2**19))

    return rows.mapInArrow(process_batches, layout)


def _compared(
    pairs: DataFrame, tiles: DataFrame, compare: Callable, layout: str
) -> DataFrame:
    """Join each pair to the texts of both its tiles and apply ``compare``."""
    sources = tiles.select(*_TILE_COLUMNS, "text").toDF(*_SOURCE_COLUMNS, "source_text")
    with_texts = pairs.join(
        _having(sources, pairs, *_SOURCE_COLUMNS), _SOURCE_COLUMNS
    ).join(_having(tiles, pairs, *_TILE_COLUMNS), _TILE_COLUMNS)
    return _map_decompressed_texts(with_texts, compare, layout, "text", "source_text")


def _find_missed_repeats(
    verified: DataFrame, pairs: DataFrame, tiles: DataFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Yield matches for passages that did not match the first run with their signature.

    Removed passages skip later rounds, which avoids pairwise comparison of large near-duplicate
    clusters. A passage that is never removed is compared with every distinct text that contains
    one of its probe keys.
    """
    unmatched = _unmatched_runs(verified, rule)
    if unmatched.isEmpty():
        return
    tile_tokens = checkpointed(
        _tokens_per_tile(_runs_in_same_buckets(unmatched, pairs), tiles, rule)
    )
    shared_tokens = checkpointed(_shared_tokens(tile_tokens))
    pending = _probes(unmatched, tile_tokens, shared_tokens, rule)
    if pending.isEmpty():
        return
    postings = checkpointed(
        _build_postings(pending.selectExpr("inline(runs)"), tile_tokens, tiles, rule)
    )
    schedule = checkpointed(_assign_rounds(postings))
    tiles = checkpointed(
        _having(
            tiles,
            schedule.select(_TILE_COLUMNS).union(pending.select(_TILE_COLUMNS)),
            *_TILE_COLUMNS,
        )
    )
    for (round_idx,) in sorted(schedule.select("turn").distinct().collect()):
        sources = (
            schedule.filter(schedule.turn == round_idx)
            .select("key", *_TILE_COLUMNS)
            .toDF("key", *_SOURCE_COLUMNS)
        )
        candidates = checkpointed(
            pending.selectExpr(*_TILE_COLUMNS, "inline(runs)")
            .join(sources, "key")
            .filter("source_id < doc_id")
            .groupBy(*_TILE_COLUMNS, *_SOURCE_COLUMNS)
            .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        )
        if not candidates.isEmpty():
            results = _compared(candidates, tiles, rule.search, _MATCHES_SCHEMA)
            matches = checkpointed(results.filter("size(spans) > 0"))
            yield matches
            pending = _unmatched_runs(
                pending.unionByName(matches, allowMissingColumns=True), rule
            )
            if pending.isEmpty():
                return


def _unmatched_runs(results: DataFrame, rule: PassageRule) -> DataFrame:
    """Collect each tile's ``runs`` and drop the passages fully covered by its ``spans``."""
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("runs", "spans")
    )
    by_tile = (
        results.groupBy(*_TILE_COLUMNS).agg(*aggregations).filter("size(runs) > 0")
    )
    return _with_new_runs(
        by_tile, rule.unsettled, _RUNS_SCHEMA, "runs", "spans", size=2**12
    )


def _runs_in_same_buckets(unmatched: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each tile's ``runs``, matched or not, that share a signature with an unmatched run."""
    runs = pairs.selectExpr("*", "explode(runs) AS run").selectExpr(
        *_TILE_COLUMNS,
        f"run DIV {TILE_SIZE**3} % {TILE_SIZE} AS first",
        f"run DIV {TILE_SIZE**2} % {TILE_SIZE} AS last",
        f"{_SOURCE_KEY} ^ (run DIV {TILE_SIZE**4} * {TILE_SIZE} + run DIV {TILE_SIZE} % {TILE_SIZE}) AS key",
    )
    bucket_runs = _having(runs, unmatched.selectExpr("inline(runs)"), "key")
    return bucket_runs.groupBy(*_TILE_COLUMNS).agg(
        F.collect_set(F.struct("first", "last")).alias("runs")
    )


def _tokens_per_tile(runs: DataFrame, tiles: DataFrame, rule: PassageRule) -> DataFrame:
    schema = "doc_id bigint, tile bigint, key bigint, place smallint, size smallint, least smallint"
    return _map_decompressed_texts(
        runs.join(tiles, _TILE_COLUMNS), rule.holdings, schema, "text"
    )


def _shared_tokens(tile_tokens: DataFrame) -> DataFrame:
    """Return the tokens that occur in multiple documents, each with its earliest document ID."""
    return (
        tile_tokens.groupBy("key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.count("*").alias("holders"),
            F.min("least").alias("least"),
        )
        .filter("first_id < last_id")
        .drop("last_id")
    )


def _probes(
    unmatched: DataFrame,
    tile_tokens: DataFrame,
    shared_tokens: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Return each tile's ``runs`` of unmatched passages, labeled with their probe keys."""
    index = _having(tile_tokens.drop("least"), unmatched, *_TILE_COLUMNS).join(
        broadcast_summary_if_small(shared_tokens), "key"
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", "key", "holders", "size", "least"))
    )
    known_tokens = (
        index.filter("first_id < doc_id")
        .groupBy(*_TILE_COLUMNS)
        .agg(sorted_tokens.alias("known"))
    )
    with_tokens = unmatched.join(known_tokens, _TILE_COLUMNS)
    return _with_new_runs(
        with_tokens, rule.probes, _PROBES_SCHEMA, "runs", "known", size=2**15
    )


def _build_postings(
    probes: DataFrame, tile_tokens: DataFrame, tiles: DataFrame, rule: PassageRule
) -> DataFrame:
    """Build an inverted index from probe ``key`` to tiles, using only each text's first copy."""
    head_bit, tail_bit, endpoints_bit = map(
        "shiftleft(1L, int({} & 63))".format, ("head", "tail", "(head ^ tail)")
    )
    stack_args = f"head, {tail_bit}, 0L, 0L, tail, 0L, {head_bit}, 0L, rare, 0L, 0L, {endpoints_bit}"
    bitset_columns = ("tails", "heads", "ends")
    token_bitsets = checkpointed(
        probes.selectExpr(f"stack(3, {stack_args})")
        .toDF("key", *bitset_columns)
        .groupBy("key")
        .agg(*(F.bit_or(name).alias(name) for name in bitset_columns))
    )
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("place", "key", *bitset_columns))
    )
    probed = (
        tile_tokens.join(broadcast_summary_if_small(token_bitsets), "key")
        .groupBy(*_TILE_COLUMNS)
        .agg(sorted_tokens.alias("probed"))
    )
    unique_tiles = tiles.groupBy("text_hash", "tile").agg(
        F.min("doc_id").alias("doc_id")
    )
    probe_filter = HashFilter(probes.selectExpr("stack(2, key, head ^ tail)"))
    broadcast_filter = probes.sparkSession.sparkContext.broadcast(probe_filter)

    def emit_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        return rule.listings(batch, broadcast_filter.value)

    schema = "doc_id bigint, tile bigint, key bigint"
    postings = _map_in_slices(
        probed.join(unique_tiles, _TILE_COLUMNS),
        emit_postings,
        schema,
        "probed",
        size=2**11,
    )
    return _having(postings, probes, "key")


def _with_new_runs(
    tiles: DataFrame, func: Callable, runs_schema: str, *columns: str, size: int
) -> DataFrame:
    """Recompute each tile's ``runs`` with ``func`` and drop tiles that have none."""
    rows = _map_in_slices(
        tiles, func, f"doc_id bigint, tile bigint, {runs_schema}", *columns, size=size
    )
    return checkpointed(rows.filter("size(runs) > 0"))


def _assign_rounds(postings: DataFrame) -> DataFrame:
    """Assign each posting a search round (``turn``). Round 0 has only the key's first document."""
    aggregations = F.min("doc_id").alias("first_id"), F.count("*").alias("holders")
    index = postings.join(
        broadcast_summary_if_small(
            checkpointed(postings.groupBy("key").agg(*aggregations))
        ),
        "key",
    )
    position_expr = (
        f"pmod(xxhash64(doc_id, tile), {TILE_ID_SPACE}) / {TILE_ID_SPACE} * holders"
    )
    round_expr = f"if(doc_id = first_id, 0, 1 + floor(log({_ROUND_GROWTH_FACTOR}, greatest({position_expr}, 1))))"
    return index.selectExpr("key", *_TILE_COLUMNS, f"{round_expr} AS turn")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS]))
    for batch in slices(batches, "text"):
        words = Words(batch["text"])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        merged = [_merged(spans or []) for spans in batch["spans"].to_pylist()]
        for row, spans in enumerate(merged):
            if spans:
                texts[row] = _remove_spans(words, row, spans)
        removed_counts = [
            sum(end - start for start, end, _ in spans) for spans in merged
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "removed_words": pa.array(removed_counts, pa.int64()),
                "spans": pa.array(merged, span_type),
            }
        )


def _merged(spans: list[dict]) -> list[tuple[int, int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end, source_id in map(dict.values, spans):
        if merged and start <= merged[-1][1]:
            start, prev_end, prev_source_id = merged.pop()
            end = max(end, prev_end)
            source_id = min(source_id, prev_source_id)
        merged.append((start, end, source_id))
    return merged


def _remove_spans(words: Words, row: int, spans: list[tuple[int, int, int]]) -> bytes:
    """Return a row's text with the words in ``spans`` and their trailing whitespace removed."""
    starts = [
        *words.starts[words.bounds[row] : words.bounds[row + 1]],
        words.byte_bounds[row + 1],
    ]
    byte_offsets = [
        words.byte_bounds[row],
        *(starts[pos] for span in spans for pos in span[:2]),
        starts[-1],
    ]
    return b"".join(
        words.data[start:end].tobytes()
        for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
