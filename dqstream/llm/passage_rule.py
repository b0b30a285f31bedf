"""Repeated-passage matching criteria and the Arrow batch operations that evaluate them."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from dqstream.llm import arrays
from dqstream.llm.compact_windows import MAX_TOKENS, TokenLists, rehash
from dqstream.llm.hash_filter import HashFilter
from dqstream.llm.words import Words, extend, shingles

# Passage start positions per tile. Texts are split into overlapping tiles to bound row size.
TILE_SIZE = 1024
# A text's tile IDs are consecutive, starting at the text hash, modulo this value.
TILE_ID_SPACE = 2**36

_MAX_BANDS = 2**63 // (TILE_ID_SPACE * TILE_SIZE**2)
_OWN = np.uint64(1)
# Approximate number of passage pairs held in memory at once when searching a source tile.
_PAIRS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria and MinHash LSH settings for near-duplicate passages.

    A passage is ``words`` consecutive words, and its tokens are its lowercased shingles. It matches
    another passage if their Jaccard similarity is at least ``percent`` and its first and last
    shingles occur within ``slack`` positions of the other's. The endpoint check keeps spans from
    extending into a document's original content.

    A match is detected if all ``hashes_per_band`` min-hashes agree in at least one of the
    ``bands``. By default, recall is 99.4% at the threshold and 100% for exact duplicates.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    bands: int = 5
    hashes_per_band: int = 2

    def __post_init__(self):
        if not 1 <= self.width <= MAX_TOKENS - TILE_SIZE:
            raise ValueError(
                f"A passage must hold 1 to {MAX_TOKENS - TILE_SIZE} shingles."
            )
        if not 1 <= self.bands <= _MAX_BANDS:
            raise ValueError(f"There must be 1 to {_MAX_BANDS} bands.")

    @property
    def width(self) -> int:
        """The number of tokens in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """The maximum distance that insertions or deletions can shift a matching passage's end."""
        return self.width * (100 - self.percent) // 100

    def tiles(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Split texts into tiles, identified by ``doc_id`` and ``tile`` even if texts share an ID."""
        words = Words(pc.ascii_lower(docs["text"]))
        tile_counts = np.maximum(words.counts - self.words + TILE_SIZE, 0) // TILE_SIZE
        doc_idx = arrays.parent_indices(arrays.lengths_to_offsets(tile_counts))
        tile_idx = arrays.concat_ranges(np.zeros_like(tile_counts), tile_counts)
        first = words.bounds[doc_idx] + tile_idx * TILE_SIZE
        last = (
            np.minimum(first + TILE_SIZE + self.words - 1, words.bounds[doc_idx + 1])
            - 1
        )
        byte_ranges = zip(words.starts[first].tolist(), words.ends[last].tolist())
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "tile": (docs["text_hash"].to_numpy()[doc_idx] + tile_idx)
                % TILE_ID_SPACE,
                "text_hash": docs["text_hash"].take(doc_idx),
                "first_word": tile_idx * TILE_SIZE,
                "text": pa.array(
                    [words.data[a:b].tobytes() for a, b in byte_ranges], pa.binary()
                ),
            }
        )

    def signatures(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the signature and last start position of each passage run, per tile and band."""
        words = Words(tiles["text"])
        tokens, offsets = shingles(words.hashes(), words.bounds, self.shingle_words)
        token_lists = TokenLists(tokens, offsets, self.width)
        columns = {"doc_id": tiles["doc_id"], "tile": tiles["tile"]}
        for band in range(self.bands):
            run_starts, signatures = token_lists.signature_runs(
                self._hash_numbers(band)
            )
            run_offsets = np.searchsorted(run_starts, offsets)
            tile_idx = arrays.parent_indices(run_offsets)
            unclipped_ends = np.append(run_starts[1:], offsets[-1]) - 1
            run_ends = np.minimum(unclipped_ends, offsets[tile_idx + 1] - self.width)
            relative_ends = (run_ends - offsets[tile_idx]).astype(np.int16)
            columns[f"signatures_{band}"] = arrays.to_lists(
                signatures.view(np.int64), run_offsets
            )
            columns[f"lasts_{band}"] = arrays.to_lists(relative_ends, run_offsets)
        return pa.record_batch(columns)

    def verify(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        """Compare each candidate passage in a tile with the aligned passage in its source tile.

        For each pair, returns matching start positions as ``spans`` and unmatched candidates as
        ``runs``. A run's ``key`` identifies its LSH bucket by ``source_key`` and the source run.
        """
        packed, run_offsets = arrays.from_lists(pairs["runs"])
        pair_idx = arrays.parent_indices(run_offsets)
        band, first, last, source_first, source_last = np.unravel_index(
            packed, (self.bands, *[TILE_SIZE] * 4)
        )
        tokens, offsets = self._tokens(pairs["text"], pair_idx, first, last)
        source_tokens, source_offsets = self._tokens(
            pairs["source_text"],
            pair_idx,
            source_first - self.slack,
            source_last + self.slack,
        )
        # The first run with a signature identifies the bucket as well as the signature does.
        buckets = pairs["source_key"].to_numpy()[pair_idx] ^ (
            band * TILE_SIZE + source_first
        )

        lengths = last - first + 1
        is_match = np.zeros(len(tokens), bool)
        unmatched = []
        for band_idx in range(self.bands):
            runs = np.flatnonzero(band == band_idx)
            starts = arrays.concat_ranges(
                offsets[pair_idx[runs]] + first[runs], lengths[runs]
            )
            runs = runs.repeat(lengths[runs])[~is_match[starts]]
            starts = starts[~is_match[starts]]
            hash_idx = self._hash_numbers(band_idx)[0]
            source_base = source_offsets[pair_idx[runs]]
            is_match[starts] = self._compare(
                sliding_window_view(rehash(tokens, hash_idx), self.width)[starts],
                rehash(source_tokens, hash_idx),
                run=(source_base + source_first[runs], source_base + source_last[runs]),
                tile=(source_base, source_offsets[pair_idx[runs] + 1] - 1),
            )
            unmatched.append([starts, buckets[runs]])
        unmatched = np.concatenate(unmatched, axis=1)

        starts, key = unmatched[:, ~is_match[unmatched[0]]]
        unmatched_runs = _encode_runs(offsets, starts, key=key)
        return _build_match_batch(pairs, offsets, is_match).append_column(
            "runs", unmatched_runs
        )

    def unsettled(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Return each tile's ``runs``, excluding passages fully covered by its ``spans``."""
        offsets = np.arange(len(tiles) + 1) * (TILE_SIZE + self.words)
        starts, key = _expand_runs(tiles["runs"], offsets, "key")
        (matches,) = _expand_runs(tiles["spans"], offsets)
        matches = np.concatenate([[-self.words - 1], np.sort(matches), [offsets[-1]]])
        prev_match = matches[np.searchsorted(matches, starts, "right") - 1]
        is_uncovered = (
            matches[np.searchsorted(matches, starts)] - prev_match > self.words
        )
        runs = _encode_runs(offsets, starts[is_uncovered], key=key[is_uncovered])
        return tiles.select(["doc_id", "tile"]).append_column("runs", runs)

    def holdings(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Emit one row per token (``key``) in or within ``slack`` of a passage in a tile's ``runs``.

        ``size`` is the distinct token count of the passage starting at position ``place``.
        ``least`` is the minimum such count among the passages within range of the token.
        """
        row, first, last = _fields(tiles["runs"], "first", "last")
        tokens, offsets = self._tokens(
            tiles["text"], row, first - self.slack, last + self.slack
        )
        tile_idx = arrays.parent_indices(offsets)
        first = offsets[row] + first
        last = offsets[row] + last
        low = np.maximum(first - self.slack, offsets[row])
        high = np.minimum(last + self.width + self.slack, offsets[row + 1])
        positions = np.flatnonzero(_coverage_counts(low, high, len(tokens)))

        # Each duplicate token within a passage reduces its distinct count by one.
        order = positions[np.argsort(tokens[positions], kind="stable")]
        duplicates = np.flatnonzero(
            (np.diff(tokens[order]) == 0) & (np.diff(order) < self.width)
        )
        earliest = np.maximum(order[duplicates + 1] - self.width + 1, 0)
        sizes = self.width - _coverage_counts(
            earliest, order[duplicates] + 1, len(tokens)
        )
        starts_with_dups = np.flatnonzero(
            (_coverage_counts(first, last + 1, len(tokens)) > 0) & (sizes < self.width)
        )
        tile_range = (
            offsets[tile_idx[starts_with_dups]],
            offsets[tile_idx[starts_with_dups] + 1] - 1,
        )
        min_sizes = np.full(len(tokens), self.width)
        for shift in range(-self.slack, self.width + self.slack):
            np.minimum.at(
                min_sizes,
                (starts_with_dups + shift).clip(*tile_range),
                sizes[starts_with_dups],
            )
        return pa.record_batch(
            {
                "doc_id": tiles["doc_id"].take(tile_idx[positions]),
                "tile": tiles["tile"].take(tile_idx[positions]),
                "key": tokens[positions].view(np.int64),
                "place": (positions - offsets[tile_idx[positions]]).astype(np.int16),
                "size": sizes[positions].astype(np.int16),
                "least": min_sizes[positions].astype(np.int16),
            }
        )

    def probes(self, tiles: pa.RecordBatch) -> pa.RecordBatch:
        """Generate probe keys for each passage in ``runs``; any match must have at least one.

        ``known`` lists the tokens that also occur in an earlier document, sorted by position. This
        uses prefix filtering: if a passage has n such tokens and needs an overlap of m, its source
        contains one of the n - m + 1 with the lowest frequency (``holders``). Each key combines one
        such ``rare`` token with the passage's first and last tokens, ``head`` and ``tail``. A
        passage cannot match if n < m or either endpoint is missing from ``known``.
        """
        offsets = np.arange(len(tiles) + 1) * MAX_TOKENS
        row, position, key, frequency, size, min_size = _fields(
            tiles["known"], "place", "key", "holders", "size", "least"
        )
        positions = offsets[row] + position
        starts = np.unique(*_expand_runs(tiles["runs"], offsets))
        starts = starts[
            np.isin(starts, positions) & np.isin(starts + self.width - 1, positions)
        ]
        first, last = np.searchsorted(positions, [starts, starts + self.width - 1])
        min_overlap = np.maximum(
            -(-self.percent * size[first] // 100),
            -(
                -self.percent
                * (size[first] + min_size[[first, last]].max(0))
                // (100 + self.percent)
            ),
        )

        by_frequency = np.lexsort((key, frequency))
        is_new_token = arrays.change_mask(key[by_frequency])
        ranks = np.zeros(len(key), np.int32)
        ranks[by_frequency] = is_new_token.cumsum() - 1
        passage_ranks = np.sort(
            ranks[np.minimum(first[:, None] + np.arange(self.width), last[:, None])]
        )
        is_distinct = np.diff(passage_ranks, prepend=-1) > 0
        max_misses = is_distinct.sum(1) - min_overlap
        passage, column = np.nonzero(
            is_distinct & (is_distinct.cumsum(1) <= max_misses[:, None] + 1)
        )
        rare = by_frequency[is_new_token][passage_ranks[passage, column]]

        # Use a single endpoint-only key if an endpoint is no more frequent than the whole prefix.
        prefix_frequency = np.bincount(passage, frequency[rare], len(starts))
        use_endpoints = (
            np.minimum(frequency[first], frequency[last]) <= prefix_frequency
        )[passage]
        mask = ~use_endpoints | arrays.change_mask(passage)
        passage, rare = (
            passage[mask],
            np.where(use_endpoints, first[passage], rare)[mask],
        )
        key_parts = {
            "head": key[first[passage]],
            "tail": key[last[passage]],
            "rare": key[rare],
        }
        runs = _encode_runs(
            offsets, starts[passage], key=_probe_keys(**key_parts), **key_parts
        )
        return tiles.select(["doc_id", "tile"]).append_column("runs", runs)

    def listings(
        self, tiles: pa.RecordBatch, probe_filter: HashFilter
    ) -> pa.RecordBatch:
        """Emit a posting for each probe ``key`` whose tokens occur at valid positions in a tile.

        ``probed`` lists the tokens that are part of any key, sorted by position. Each has bitsets
        of its associated ``tails``, ``heads`` and endpoint pairs (``ends``), indexed by their
        lowest six bits. These are cheap to check but saturate for common tokens as the corpus
        grows, so candidates must also pass ``probe_filter``, which contains each probe's key and
        its ``head ^ tail``.
        """
        row, position, token, tail_bits, head_bits, endpoint_bits = _fields(
            tiles["probed"], "place", "key", "tails", "heads", "ends"
        )
        # Space tiles far enough apart that range lookups never cross into another tile.
        positions = row * 4 * MAX_TOKENS + position
        head = np.flatnonzero(tail_bits)
        expected_tail = positions[head] + self.width - 1
        range_idx, tail = _range_join(
            positions, expected_tail - 2 * self.slack, expected_tail + 2 * self.slack
        )
        head = head[range_idx]
        mask = _has_bit(tail_bits[head], token[tail]) & _has_bit(
            head_bits[tail], token[head]
        )
        head, tail = head[mask], tail[mask]
        mask = probe_filter.may_have(token[head] ^ token[tail])
        head, tail = head[mask], tail[mask]

        # Deduplicate endpoint pairs within a tile, keeping the first head and the last tail.
        order = np.lexsort((token[tail], token[head], row[head]))
        head, tail = head[order], tail[order]
        is_new_pair = arrays.change_mask(row[head], token[head], token[tail])
        head = head[is_new_pair]
        tail = tail[np.roll(is_new_pair, -1)]

        pair_idx, rare = _range_join(
            positions, positions[head] - self.slack, positions[tail] + self.slack
        )
        mask = _has_bit(endpoint_bits[rare], (token[head] ^ token[tail])[pair_idx])
        pair_idx, rare = pair_idx[mask], rare[mask]
        row = row[rare]
        keys = _probe_keys(token[head[pair_idx]], token[tail[pair_idx]], token[rare])
        mask = probe_filter.may_have(keys)
        row, keys = row[mask], keys[mask]
        order = np.lexsort((keys, row))
        unique_idx = order[arrays.change_mask(row[order], keys[order])]
        postings = tiles.select(["doc_id", "tile"]).take(row[unique_idx])
        return postings.append_column("key", pa.array(keys[unique_idx]))

    def search(self, pairs: pa.RecordBatch) -> pa.RecordBatch:
        """For each pair, return the ``spans`` of starts in ``runs`` that match any source passage."""
        rows = np.arange(len(pairs))
        tokens, offsets = self._tokens(
            pairs["text"], *_fields(pairs["runs"], "first", "last")
        )
        source_tokens, source_offsets = self._tokens(
            pairs["source_text"],
            rows,
            np.zeros_like(rows),
            np.full_like(rows, TILE_SIZE),
        )
        starts, pair_idx = np.unique(
            *_expand_runs(pairs["runs"], offsets)
        ), arrays.parent_indices(offsets)

        # The source must contain a passage's last token, and its first token near the match start.
        source_keys = extend(
            arrays.parent_indices(source_offsets).astype(np.uint64), source_tokens
        )
        order = np.argsort(source_keys)
        for endpoint in (self.width - 1, 0):
            lookup_keys = extend(
                pair_idx[starts].astype(np.uint64), tokens[starts + endpoint]
            )
            low, high = (
                np.searchsorted(source_keys, lookup_keys, side, order)
                for side in ("left", "right")
            )
            starts, low, high = (values[low < high] for values in (starts, low, high))
        counts = high - low
        is_match = np.zeros(len(tokens), bool)
        passages = sliding_window_view(tokens, self.width)
        split_points = np.flatnonzero(np.diff(counts.cumsum() // _PAIRS_PER_CHUNK)) + 1
        for chunk in np.split(np.arange(len(starts)), split_points):
            candidates = starts[chunk].repeat(counts[chunk])
            positions = order[arrays.concat_ranges(low[chunk], counts[chunk])]
            tile_range = (
                source_offsets[pair_idx[candidates]],
                source_offsets[pair_idx[candidates] + 1] - 1,
            )
            may_match = self._within_reach(
                passages[candidates], source_tokens, positions, tile_range
            )
            candidates = candidates[may_match]
            positions = positions[may_match]
            for shift in sorted(range(-self.slack, self.slack + 1), key=abs):
                candidates, positions = (
                    candidates[~is_match[candidates]],
                    positions[~is_match[candidates]],
                )
                tile_range = (
                    source_offsets[pair_idx[candidates]],
                    source_offsets[pair_idx[candidates] + 1] - 1,
                )
                source_starts = (positions + shift).clip(
                    tile_range[0], tile_range[1] - self.width + 1
                )
                is_match[
                    candidates[
                        self._repeating(
                            passages[candidates],
                            source_tokens,
                            source_starts,
                            tile_range,
                        )
                    ]
                ] = True
        return _build_match_batch(pairs, offsets, is_match)

    def _within_reach(
        self,
        passages: np.ndarray,
        source: np.ndarray,
        positions: np.ndarray,
        tile: tuple,
    ) -> np.ndarray:
        """Flag passages that may match a source passage starting within ``slack`` of a position.

        Uses an upper bound on Jaccard similarity. No source passage has a larger intersection than
        the window covering them all, and its union is smaller by at most the tokens it omits.
        """
        last_start = tile[1] - self.width + 1
        low, high = (
            (positions + shift).clip(tile[0], last_start)
            for shift in (-self.slack, self.slack)
        )
        window = low[:, None] + np.arange(self.width + 2 * self.slack)
        window = np.minimum(window, high[:, None] + self.width - 1)
        intersection, union = _intersection_and_union_sizes(passages, source[window])
        return 100 * intersection >= self.percent * (union - (high - low))

    def _compare(
        self, passages: np.ndarray, source: np.ndarray, run: tuple, tile: tuple
    ) -> np.ndarray:
        """Flag passages that match the min-hash-aligned passage in their source ``run``."""
        candidates = sliding_window_view(source, self.width)
        run_starts, run_idx = np.unique(run[0], return_inverse=True)
        starts = (
            run[0] + candidates[run_starts].argmin(1)[run_idx] - passages.argmin(1)
        ).clip(*run)
        return self._repeating(passages, source, starts, tile)

    def _repeating(
        self, passages: np.ndarray, source: np.ndarray, starts: np.ndarray, tile: tuple
    ) -> np.ndarray:
        """Flag passages that match the source passage at the corresponding entry of ``starts``."""
        candidates = sliding_window_view(source, self.width)
        is_match = (passages == candidates[starts]).all(1)
        rows = np.flatnonzero(~is_match)
        for endpoint in (self.width - 1, 0):
            window = starts[rows, None] + np.arange(
                endpoint - self.slack, endpoint + self.slack + 1
            )
            window = window.clip(tile[0][rows, None], tile[1][rows, None])
            rows = rows[(source[window] == passages[rows, endpoint, None]).any(1)]

        intersection, union = _intersection_and_union_sizes(
            passages[rows], candidates[starts[rows]]
        )
        is_match[rows] = 100 * intersection >= self.percent * union
        return is_match

    def _tokens(
        self, texts: pa.Array, rows: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return tokens and their offsets, hashing only the passages from ``first`` to ``last``."""
        words = Words(texts)
        starts, ends = (
            pos.clip(0, words.counts[rows]) for pos in (first, last + self.words)
        )
        base = words.bounds[rows]
        word_idx = np.flatnonzero(
            _coverage_counts(base + starts, base + ends, len(words.starts))
        )
        hashes = np.zeros(len(words.starts), np.uint64)
        hashes[word_idx] = words.hashes(word_idx)
        return shingles(hashes, words.bounds, self.shingle_words)

    def _hash_numbers(self, band: int) -> range:
        return range(band * self.hashes_per_band, (band + 1) * self.hashes_per_band)


def _coverage_counts(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Count the ranges covering each of ``length`` positions. ``ends`` are exclusive."""
    start_counts, end_counts = (
        np.bincount(pos, minlength=length + 1) for pos in (starts, ends)
    )
    return (start_counts - end_counts).cumsum()[:-1]


def _intersection_and_union_sizes(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise intersection and union sizes of two arrays' distinct tokens."""
    # Tag each side in the lowest bit so that both copies of a shared token sort adjacently.
    tagged = np.hstack([right & ~_OWN, left | _OWN])
    tagged.sort()
    adjacent_xor = tagged[:, 1:] ^ tagged[:, :-1]
    return (adjacent_xor == _OWN).sum(1), 1 + (adjacent_xor > _OWN).sum(1)


def _range_join(
    positions: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join inclusive ranges to sorted ``positions``, returning range and position indices."""
    starts = np.searchsorted(positions, low)
    counts = np.searchsorted(positions, high, "right") - starts
    return arrays.parent_indices(
        arrays.lengths_to_offsets(counts)
    ), arrays.concat_ranges(starts, counts)


def _has_bit(bits: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (bits >> (tokens & 63)) & 1 == 1


def _probe_keys(head: np.ndarray, tail: np.ndarray, rare: np.ndarray) -> np.ndarray:
    head, tail, rare = (tokens.view(np.uint64) for tokens in (head, tail, rare))
    return extend(extend(head, tail), rare).view(np.int64)


def _fields(lists: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by the named fields."""
    flat = pc.list_flatten(lists)
    lengths = pc.list_value_length(lists).to_numpy()
    rows = arrays.parent_indices(arrays.lengths_to_offsets(lengths))
    return [rows, *(flat.field(name).to_numpy().astype(np.int64) for name in names)]


def _expand_runs(runs: pa.Array, offsets: np.ndarray, *labels: str) -> list[np.ndarray]:
    """Expand runs into start positions followed by their labels. Inverse of ``_encode_runs``."""
    row, first, last, *label_values = _fields(runs, "first", "last", *labels)
    lengths = last - first + 1
    return [
        arrays.concat_ranges(offsets[row] + first, lengths),
        *(values.repeat(lengths) for values in label_values),
    ]


def _build_match_batch(
    pairs: pa.RecordBatch, offsets: np.ndarray, is_match: np.ndarray
) -> pa.RecordBatch:
    metadata = pairs.select(["doc_id", "tile", "text_hash", "first_word", "source_id"])
    return metadata.append_column(
        "spans", _encode_runs(offsets, np.flatnonzero(is_match))
    )


def _encode_runs(
    offsets: np.ndarray, starts: np.ndarray, **labels: np.ndarray
) -> pa.Array:
    """Encode consecutive ``starts`` with equal labels as (``first``, ``last``) runs per tile."""
    tile_idx = np.searchsorted(offsets, starts, "right") - 1
    order = np.argsort(tile_idx, kind="stable")
    tile_idx, starts = tile_idx[order], (starts - offsets[tile_idx])[order]
    labels = {name: values[order] for name, values in labels.items()}
    is_run_start = arrays.change_mask(
        tile_idx, starts - np.arange(len(starts)), *labels.values()
    )
    fields = {"first": starts[is_run_start], "last": starts[np.roll(is_run_start, -1)]}
    fields |= {name: values[is_run_start] for name, values in labels.items()}
    run_offsets = np.searchsorted(tile_idx[is_run_start], np.arange(len(offsets)))
    return arrays.to_lists(pa.record_batch(fields).to_struct_array(), run_offsets)
