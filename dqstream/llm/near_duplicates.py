"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

Documents with identical shingle sets are collapsed into one node. Nodes that share a band of
registers are candidates; each candidate pair's similarity is estimated from its sketches and then
verified on its full sets. Buckets are never expanded into all their pairs:

1. Each member is compared with its bucket's first node, which resolves most buckets in linear time.
2. If a bucket still spans several components, members outside the largest one are compared with all
   others, in bounded-size tiles that return only the links that merge components. Members of large
   buckets that have too many unique shingles to reach the threshold are pruned first.

Every candidate pair is therefore compared, already in one component, or pruned by an exact bound.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.llm import arrays
from dqstream.llm.components import connected_components
from dqstream.llm.frames import (
    DOCUMENT_KEY,
    checkpointed,
    select_keyed_texts,
    checkpoint_with_cleanup,
)
from dqstream.llm.set_sketch import SetSketch
from dqstream.llm.words import Words, shingles
from dqstream.operators.skew import SaltedJoin, broadcast_summary_if_small
from dqstream.session import get_shuffle_partitions

# Approximate number of shingles per block (one side of a tile), including a per-node overhead.
_BLOCK_SHINGLES = 300_000
_NODE_OVERHEAD = 800
_SHINGLES_PER_PRODUCT = 4096

_SALT = SaltedJoin(["doc_id"])


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``percent`` percent.

    Similarity is computed over shingles of ``shingle_words`` words. LSH banding misses a pair of
    similarity s with probability (1 - s^rows)^bands. The defaults miss one pair in 25,000 at
    exactly 0.8, and far fewer above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch: SetSketch = SetSketch()

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        words = Words(pc.ascii_lower(texts))
        # Pad non-empty texts that have too few words so they produce one shingle.
        padded_counts = np.where(
            words.counts > 0, np.maximum(words.counts, self.shingle_words), 0
        )
        offsets = arrays.lengths_to_offsets(padded_counts)
        word_hashes = np.zeros(offsets[-1], np.uint64)
        word_hashes[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingle_hashes, offsets = shingles(word_hashes, offsets, self.shingle_words)
        for doc_shingles in np.split(shingle_hashes, offsets[1:-1]):
            doc_shingles.sort()
        is_distinct = arrays.change_mask(shingle_hashes, arrays.parent_indices(offsets))
        return shingle_hashes[is_distinct], arrays.lengths_to_offsets(
            arrays.segment_sums(is_distinct, offsets)
        )

    def plausible(self, num_greater, num_less, size, other_size) -> np.ndarray:
        """Return a mask of pairs to verify exactly. Takes the arguments of ``SetSketch.jaccard``."""
        estimates = self.sketch.jaccard(num_greater, num_less, size, other_size)
        return estimates >= self.sketch.lowest_plausible(self.percent / 100)

    def confirmed(self, intersection_size, size, other_size):
        """Check whether pairs meet the threshold, given exact sizes as arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    A document's set contains the distinct shingles of its full ``text`` after ASCII lowercasing; a
    text shorter than the shingle length counts as one shingle. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and rows with that id are marked ``kept``.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept and have a null component. Rows that share an id are treated as separate documents, and
    duplicate rows get identical results. Other columns are ignored. Empty input gives empty output.
    """
    sketches, groups = _find_groups(select_keyed_texts(docs), similarity)
    return (
        _SALT.attach(sketches, groups, ["set_hash"])
        .withColumn("component_id", F.coalesce("first.doc_id", "doc_id"))
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``near_duplicate_groups`` keeps, with all their columns.

    Exactly one row per group is kept, even if several rows share the group's smallest id.
    """

    def find_duplicate_keys() -> DataFrame:
        sketches, groups = _find_groups(select_keyed_texts(docs), similarity)
        return (
            _SALT.attach(sketches, groups, ["set_hash"])
            .filter("first IS NOT NULL")
            .groupBy(
                *DOCUMENT_KEY,
                (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("stays"),
            )
            .count()
            .filter("NOT stays OR count > 1")
        )

    duplicate_keys = checkpoint_with_cleanup(docs.sparkSession, find_duplicate_keys)
    rows = select_keyed_texts(docs, F.struct("*").alias("row")).drop("text")
    deduplicated = rows.join(
        broadcast_summary_if_small(duplicate_keys), DOCUMENT_KEY, "left_anti"
    )
    if not (retained_keys := duplicate_keys.filter("stays")).isEmpty():
        exact_duplicates = rows.join(
            broadcast_summary_if_small(retained_keys), DOCUMENT_KEY, "left_semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(DOCUMENT_KEY))
    return deduplicated.select("row.*")


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's key with its ``n_shingles``, ``registers`` and 128-bit ``set_hash``.

    The hash is null for rows that cannot be linked (no shingles or a null ``doc_id``).
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            shingle_hashes, offsets = similarity.sets(batch["text"])
            digests = map(
                xxhash.xxh3_128_digest, np.split(shingle_hashes, offsets[1:-1])
            )
            registers = similarity.sketch.registers(shingle_hashes, offsets)
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(np.diff(offsets)))
                .append_column(
                    "registers", pa.array(row.tobytes() for row in registers)
                )
                .append_column("set_hash", pa.array(digests))
            )

    schema = "doc_id bigint, text_hash bigint, n_shingles bigint, registers binary, set_hash binary"
    return (
        select_keyed_texts(docs)
        .mapInArrow(sketch_batches, schema)
        .withColumn(
            "set_hash",
            F.expr("if(n_shingles > 0 AND doc_id IS NOT NULL, set_hash, NULL)"),
        )
    )


def _find_groups(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sketched rows and, per set in a duplicate group, that group's ``first`` document."""
    sketches = checkpointed(sketch_documents(texts, similarity))
    nodes = checkpointed(
        sketches.filter("set_hash IS NOT NULL")
        .groupBy("set_hash")
        .agg(
            F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
            _SALT.used(),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = checkpointed(_bucket_members(nodes, similarity.sketch))
    sets = checkpointed(_candidate_shingle_sets(texts, nodes, members, similarity))
    roots = connected_components(_links_to_leaders(members, sets, similarity))
    families = _prune_unlinkable_members(
        checkpointed(_unresolved_bucket_members(members, roots, sets)), sets, similarity
    )
    new_links = checkpointed(_links_in_families(families, sets, similarity))
    if not new_links.isEmpty():
        roots = connected_components(roots.union(new_links))

    linked_nodes = roots.union(roots.select("root", "root").distinct())
    group_members = checkpointed(
        nodes.join(linked_nodes, "node", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("set_hash", "salts", "first", "coalesce(root, node) AS root")
    )
    representatives = checkpointed(
        group_members.groupBy("root").agg(F.min("first").alias("first"))
    )
    return sketches.drop("registers"), group_members.drop("first").join(
        representatives, "root"
    ).drop("root")


def _bucket_members(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return ``bucket``, ``node`` and ``leader`` for each LSH bucket with more than one node."""
    band_bytes = 2 * sketch.rows
    banded = nodes.withColumn(
        "band", F.explode(F.lit(list(range(sketch.bands))))
    ).selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket",
        "node",
    )
    leaders = checkpointed(
        banded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    return banded.join(broadcast_summary_if_small(leaders), "bucket")


def _candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the sketch and ``shingles`` of each node that shares a bucket with another node."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slices(batches, "text"):
            shingle_hashes, offsets = similarity.sets(batch["text"])
            shingle_lists = arrays.to_lists(shingle_hashes.view(np.int64), offsets)
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_lists})

    candidate_nodes = checkpointed(
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "first.*", "n_shingles", "registers"
        )
    )
    return (
        texts.join(
            broadcast_summary_if_small(candidate_nodes.select("node", *DOCUMENT_KEY)),
            DOCUMENT_KEY,
        )
        .select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(shingle_batches, "node bigint, shingles array<bigint>")
        .join(candidate_nodes.drop(*DOCUMENT_KEY), "node")
    )


def _links_to_leaders(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified links between bucket members and their leaders."""

    def filter_by_estimate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = _decode_registers(batch["registers"])
            leader_registers = _decode_registers(batch["leader_registers"])
            sizes = (
                batch["n_shingles"].to_numpy(),
                batch["leader_n_shingles"].to_numpy(),
            )
            is_plausible = similarity.plausible(
                (registers > leader_registers).sum(1),
                (registers < leader_registers).sum(1),
                *sizes,
            )
            yield batch.select(["node", "leader"]).filter(is_plausible)

    def join_pair_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        nodes = sets.select("node", *columns)
        leaders = nodes.toDF("leader", *(f"leader_{name}" for name in columns))
        return pairs.join(nodes, "node").join(leaders, "leader")

    candidates = checkpointed(
        members.filter("node != leader").select("node", "leader").distinct()
    )
    sketches = join_pair_columns(candidates, "n_shingles", "registers")
    plausible_pairs = sketches.mapInArrow(
        filter_by_estimate, "node bigint, leader bigint"
    )
    set_exprs = (
        "array_intersect(shingles, leader_shingles)",
        "shingles",
        "leader_shingles",
    )
    is_linked = similarity.confirmed(
        *(F.expr(f"bigint(size({expr}))") for expr in set_exprs)
    )
    return (
        join_pair_columns(plausible_pairs, "shingles")
        .filter(is_linked)
        .select("node", "leader")
    )


def _unresolved_bucket_members(
    members: DataFrame, roots: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the non-leader members of buckets that still span multiple components.

    A bucket's largest component is its core, whose members need not be compared with each other.
    Similar texts produce largely the same buckets across bands, so buckets whose cores have the
    same smallest node are processed together as one ``family``.
    """
    member_roots = checkpointed(
        members.filter("node != leader")
        .join(roots, "node", "left")
        .selectExpr("bucket", "node", "coalesce(root, node) AS root")
    )
    cores = checkpointed(
        member_roots.groupBy("bucket", "root")
        .agg(
            F.expr("struct(count(*), root AS core, min(node) AS family)").alias("part")
        )
        .groupBy("bucket")
        .agg(F.max("part").alias("largest"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select("bucket", "largest.core", "largest.family")
    )
    return (
        member_roots.join(cores, "bucket")
        .selectExpr("family", "node", "root", "root = core AS in_core")
        .distinct()
        .join(sets.select("node", "n_shingles"), "node")
        .withColumn("weight", F.col("n_shingles") + _NODE_OVERHEAD)
    )


def _prune_unlinkable_members(
    families: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large families that cannot reach the threshold within their family.

    A node's overlap is bounded by the number of its shingles that also occur in another node. This
    prunes, in linear time, templated pages that share a bucket but have mostly unique content.
    """
    large_families = checkpointed(
        families.groupBy("family")
        .agg(F.min("n_shingles").alias("smallest"), F.sum("weight").alias("total"))
        .filter(f"total > {2 * _BLOCK_SHINGLES}")
    )
    if large_families.isEmpty():
        return families
    unique_shingle_counts = checkpointed(
        sets.join(families.join(large_families, "family"), "node", "left_semi")
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.col("private")
    can_link = similarity.confirmed(
        max_overlap, F.col("n_shingles"), F.greatest("smallest", max_overlap)
    )
    return checkpointed(
        families.join(large_families, "family", "left")
        .join(unique_shingle_counts, "node", "left")
        .filter(F.isnull("smallest") | F.isnull("private") | can_link)
        .select(*families.columns)
    )


def _links_in_families(
    families: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the links between the components of each family, as pairs of component roots.

    Each family is split into blocks, with non-core blocks numbered first. Every non-core block is
    compared with every block, using one tile per block pair.
    """
    block_counts = checkpointed(
        families.groupBy("family")
        .agg(
            F.expr(f"ceil(sum(if(in_core, 0, weight)) / {_BLOCK_SHINGLES}) AS outside"),
            F.expr(f"ceil(sum(if(in_core, weight, 0)) / {_BLOCK_SHINGLES}) AS inside"),
        )
        .filter("outside > 0")
    )
    block_assignments = checkpointed(
        families.join(block_counts, "family").selectExpr(
            "family",
            "node",
            "root",
            "if(in_core, outside, 0) + pmod(xxhash64(node), if(in_core, inside, outside)) AS block",
            "outside + if(in_core, 0, inside) AS partners",
        )
    )

    def find_links(tile: pa.Table) -> pa.Table:
        links = np.array(_links_in_tile(tile, similarity), np.int64).reshape(-1, 2)
        return pa.table({"node": links[:, 0], "root": links[:, 1]})

    tile_keys = ["family", "first_block", "second_block"]
    return (
        block_assignments.join(sets, "node")
        .selectExpr("*", "explode(sequence(0L, partners - 1)) AS met")
        .selectExpr(
            "*",
            "least(block, met) AS first_block",
            "greatest(block, met) AS second_block",
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_links, "node bigint, root bigint")
    )


def _links_in_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return a spanning forest of the links between the components in a tile's two blocks."""
    blocks, roots, sizes = (
        tile[name].to_numpy() for name in ("block", "root", "n_shingles")
    )
    left_rows = np.flatnonzero(blocks == tile["first_block"][0].as_py())
    right_rows = np.flatnonzero(blocks == tile["second_block"][0].as_py())
    registers = _decode_registers(tile["registers"])
    hash_weights = arrays.mix(np.arange(1, similarity.sketch.rows + 1, dtype=np.uint64))
    band_hashes = registers.reshape(len(tile), -1, len(hash_weights)) @ hash_weights

    is_candidate = (band_hashes[left_rows, None] == band_hashes[right_rows]).any(2) & (
        roots[left_rows, None] != roots[right_rows]
    )
    if np.array_equal(left_rows, right_rows):
        is_candidate = np.triu(is_candidate)
    rows, columns = np.nonzero(is_candidate)
    left_idx = left_rows[rows]
    right_idx = right_rows[columns]
    if not len(left_idx):
        return []
    num_greater, num_less = (
        np.concatenate(
            [
                compare(registers[i], registers[right_rows[mask]]).sum(1)
                for i, mask in zip(left_rows, is_candidate)
            ]
        )
        for compare in (np.greater, np.less)
    )
    is_plausible = similarity.plausible(
        num_greater, num_less, sizes[left_idx], sizes[right_idx]
    )
    left_idx = left_idx[is_plausible]
    right_idx = right_idx[is_plausible]
    is_linked = similarity.confirmed(
        _intersection_sizes(tile["shingles"], left_idx, right_idx),
        sizes[left_idx],
        sizes[right_idx],
    )
    return _spanning_forest(
        np.column_stack([roots[left_idx], roots[right_idx]])[is_linked].tolist()
    )


def _intersection_sizes(
    sets: pa.ChunkedArray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute exact intersection sizes for pairs of sets using incidence matrix products."""
    unique_indices, inverse = np.unique([one, other], return_inverse=True)
    shingle_hashes, offsets = arrays.from_lists(sets.take(unique_indices))
    order = np.argsort(shingle_hashes)
    set_ids = arrays.parent_indices(offsets)[order]
    shingle_ids = np.cumsum(arrays.change_mask(shingle_hashes[order])) - 1
    intersections = np.zeros((len(unique_indices), len(unique_indices)), np.int64)
    chunk_starts = np.flatnonzero(
        arrays.change_mask(shingle_ids // _SHINGLES_PER_PRODUCT)
    )
    for chunk_set_ids, chunk_shingle_ids in zip(
        np.split(set_ids, chunk_starts)[1:], np.split(shingle_ids, chunk_starts)[1:]
    ):
        incidence = np.zeros(
            (len(unique_indices), chunk_shingle_ids[-1] - chunk_shingle_ids[0] + 1),
            np.float32,
        )
        incidence[chunk_set_ids, chunk_shingle_ids - chunk_shingle_ids[0]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections[tuple(inverse.reshape(2, -1))]


def _spanning_forest(links: list[list[int]]) -> list[tuple[int, int]]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for src, dst in links:
        low, high = sorted((find_root(src), find_root(dst)))
        if low != high:
            parents[high] = low
    return list(parents.items())


def _decode_registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrays.from_binary(column)[0].view(np.uint16).reshape(len(column), -1)
