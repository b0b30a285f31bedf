"""Batched SentencePiece BPE encoding with BPE-dropout."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from dqstream.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary,
    mix,
    mix_scalar,
    concat_ranges,
    segment_sums,
)
from dqstream.llm.pretokens import with_leading_space
from dqstream.llm.words import code_points

_NO_PIECE, _ABSORBED = -1, -2
_NO_CANDIDATE = np.iinfo(np.int32).max
# Segments of up to 64 characters are bucketed by length and merged with vectorized operations.
_COLUMN_BITS = 6
_WIDTHS = (4, 8, 12, 16, 32, 2**_COLUMN_BITS)

_PROBE_TEXT = "  Unbelievably,  tokenisation's\tinternationalization ﬁ 12345 東京 🦀!\n"


class PieceModel:
    """The vocabulary and merge rules of a BPE model with byte fallback.

    Non-BPE models and models that normalize their input are rejected, because their
    segmentations would not decode to the original text.
    """

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        vocab = {
            processor.id_to_piece(piece_id).replace("▁", " "): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        self.size = len(ids)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([b]) for b, piece_id in enumerate(self.byte_ids.tolist())
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in ids], pa.large_binary()
        )

        self.lengths = np.array([len(processor.id_to_piece(i)) for i in ids])
        ranks = np.unique([-processor.get_score(i) for i in ids], return_inverse=True)[
            1
        ]
        # As in the lookup tables below, the last entry is a sentinel for index -1.
        self.priorities = np.append(ranks << _COLUMN_BITS, _NO_CANDIDATE).astype(
            np.int32
        )

        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._letter_ids = np.full(max(char_ids) + 2, _NO_PIECE, np.int32)
        self._letter_ids[list(char_ids)] = list(char_ids.values())
        merges, char_bigrams = {}, set()
        for piece, piece_id in vocab.items():
            for pos in range(1, len(piece)):
                char_bigrams.add(vocab[piece[pos - 1]] * self.size + vocab[piece[pos]])
                if piece[:pos] in vocab and piece[pos:] in vocab:
                    merges[vocab[piece[:pos]] * self.size + vocab[piece[pos:]]] = (
                        piece_id
                    )
        self._neighbours = pd.Index(sorted(char_bigrams))
        self.merges = merges
        self._pairs = pd.Index(list(merges))
        self._merged = np.array([*merges.values(), _NO_PIECE], np.int32)

        probe_ids, offsets = self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.uint64), 0.0
        )
        if probe_ids.tolist() != processor.encode(_PROBE_TEXT) or self.decode(
            probe_ids, offsets
        ) != [_PROBE_TEXT]:
            raise ValueError(f"{path} is not a lossless BPE model with byte fallback.")

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece ID for each pair, or -1 if the pair has no merge rule."""
        return self._merged[
            self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        ]

    def encode(
        self, texts: pa.Array, keys: np.ndarray, dropout: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts as piece IDs and offsets. Each text's key seeds its dropout."""
        data, byte_offsets = from_binary(with_leading_space(texts))
        chars, char_offsets = code_points(data)
        text_offsets = np.searchsorted(char_offsets, byte_offsets)
        symbols = self._letter_ids.take(chars, mode="clip")

        # Split between characters that are never adjacent in a piece, as no merge can span them.
        pairs = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = (self._neighbours.get_indexer(pairs) < 0) | (
            symbols[1:] == _NO_PIECE
        )
        is_boundary[text_offsets] = True

        lengths = np.diff(text_offsets)
        positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
        _MergeQueue(
            self,
            symbols,
            is_boundary,
            np.repeat(keys, lengths) + positions * GOLDEN_GAMMA,
            dropout,
        ).process()

        byte_lengths = np.diff(char_offsets)
        counts = np.where(symbols == _NO_PIECE, byte_lengths, symbols != _ABSORBED)
        ids = np.repeat(symbols, counts)
        unknown = np.flatnonzero(symbols == _NO_PIECE)
        ids[ids == _NO_PIECE] = self.byte_ids[
            data[concat_ranges(char_offsets[unknown], byte_lengths[unknown])]
        ]
        return ids, lengths_to_offsets(segment_sums(counts, text_offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each list of IDs to text, replacing invalid UTF-8 sequences with U+FFFD."""
        data, piece_offsets = from_binary(self._surfaces.take(ids))
        byte_offsets = piece_offsets[offsets].tolist()
        return [
            str(data[start:end].data, "utf-8", "replace").removeprefix(" ")
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]


class _MergeQueue:
    """Merges ``symbols`` in place, highest score first, breaking ties by leftmost position.

    Each symbol is stored at the index of its first character. A dequeued candidate is permanently
    dropped if the hash of its text's key, position and piece ID is below the dropout threshold.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        is_boundary: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._cut = is_boundary
        self._keys = keys
        self._threshold = int(dropout * 2**63)
        self._before = np.arange(-1, len(symbols))
        self._pending = np.full(len(symbols), _NO_PIECE, np.int32)

    def process(self) -> None:
        """Apply merges to every segment between two consecutive boundaries."""
        offsets = np.flatnonzero(self._cut)
        starts, lengths = offsets[:-1], np.diff(offsets)
        for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._side_by_side(starts[in_bucket], lengths[in_bucket], width)
        for segment in np.flatnonzero(lengths > _WIDTHS[-1]):
            self._with_heap(int(offsets[segment]), int(offsets[segment + 1]))

    def _side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge short segments in a batch, using one matrix column as each segment's queue.

        Each iteration pops the best candidate from every column.
        """
        model, symbols = self._model, self._symbols
        queues = np.full((width, len(starts)), _NO_CANDIDATE, np.int32)
        flat_queues = queues.reshape(-1)

        def enqueue(segments: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            self._pending[left] = pieces = model.merged(symbols[left], symbols[right])
            slots = left - starts[segments]
            flat_queues[slots * len(starts) + segments] = (
                model.priorities[pieces] | slots
            )

        left = concat_ranges(starts, lengths - 1)
        enqueue(np.repeat(np.arange(len(starts)), lengths - 1), left, left + 1)
        while len(
            segments := np.flatnonzero((best := queues.min(axis=0)) != _NO_CANDIDATE)
        ):
            slots = (best[segments] & (2**_COLUMN_BITS - 1)).astype(np.int64)
            flat_queues[slots * len(starts) + segments] = _NO_CANDIDATE
            left = starts[segments] + slots
            dropout_hashes = mix(
                self._keys[left] ^ self._pending[left].astype(np.uint64)
            )
            accepted = np.flatnonzero(dropout_hashes >> 1 >= self._threshold)
            segments, left = segments[accepted], left[accepted]

            pieces = self._pending[left]
            right, next_pos = (
                left + model.lengths[symbols[left]],
                left + model.lengths[pieces],
            )
            symbols[left], symbols[right], self._before[next_pos] = (
                pieces,
                _ABSORBED,
                left,
            )
            flat_queues[(right - starts[segments]) * len(starts) + segments] = (
                _NO_CANDIDATE
            )
            interior = np.flatnonzero(~self._cut[left])
            enqueue(segments[interior], self._before[left[interior]], left[interior])
            interior = np.flatnonzero(~self._cut[next_pos])
            enqueue(segments[interior], left[interior], next_pos[interior])

    def _with_heap(self, start: int, end: int) -> None:
        """Merge one long segment using a heap, as the matrix approach would take quadratic time."""
        model = self._model
        symbols = self._symbols[start:end].tolist()
        heap = []
        keys = self._keys[start:end].tolist()
        prev_pos = list(range(-1, end - start))

        def enqueue(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            if piece := model.merges.get(pair[0] * model.size + pair[1]):
                heapq.heappush(
                    heap, (model.priorities.item(piece), left, right, pair, piece)
                )

        for left in range(len(symbols) - 1):
            enqueue(left, left + 1)
        while heap:
            _, left, right, pair, piece = heapq.heappop(heap)
            is_current = pair == (symbols[left], symbols[right])
            if is_current and mix_scalar(keys[left] ^ piece) >> 1 >= self._threshold:
                next_pos = left + model.lengths.item(piece)
                symbols[left], symbols[right], prev_pos[next_pos] = (
                    piece,
                    _ABSORBED,
                    left,
                )
                if left:
                    enqueue(prev_pos[left], left)
                if next_pos < len(symbols):
                    enqueue(left, next_pos)
        self._symbols[start:end] = symbols
