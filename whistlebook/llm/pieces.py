"""Reproducible, lossless SentencePiece tokenization with subword sampling.

The possible segmentations of a text form a lattice. Forward filtering sums the probability of reaching each position,
and backward sampling then draws one path in proportion to its probability (Kudo, 2018). Every draw is a hash of the
row's key and the position, so the result is independent of partitioning and task retries.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from whistlebook.llm.batches import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    slices_by_weight,
    hash_to_uniform,
    to_utf8_buffer,
)

# Low enough that byte fallback is only used where no other piece covers the byte.
_BYTE_LOG_WEIGHT = -2000.0

# Segments up to this length are sampled in vectorised batches, sized in bytes. Longer ones are sampled individually.
_LONGEST_IN_STEP = 1024
_BYTES_PER_LATTICE = 1 << 21
_BYTES_PER_WINDOW = 1 << 14


class PieceTokenizer:
    """Encodes and decodes columns using a SentencePiece model with byte fallback.

    Texts are not normalised. Characters without a piece, and a literal "▁", are encoded as bytes. Control token
    strings are treated as plain text. An `alpha` below 1 makes rare segmentations more likely.
    """

    def __init__(
        self, spark: SparkSession, model_file: str, alpha: float = 0.5
    ) -> None:
        # The vocabulary is a few megabytes and depends only on the model. Broadcast plain arrays so any worker can unpickle it.
        self._arrays = spark.sparkContext.broadcast(
            vars(Vocabulary.load(model_file, alpha))
        )

    def encode(self, text: Column | str, key: Column | str, seed: int = 0) -> Column:
        """Return a struct of `ids`, sampled for this `key` and `seed`, and `lossless`, whether they decode to the text.

        Empty text gives an empty array and null text gives null ids. Null keys are valid. Texts of any length are
        sampled without truncation, from the full distribution over their segmentations.
        """
        broadcast_vocab = self._arrays

        @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
        def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            vocabulary = Vocabulary(**broadcast_vocab.value)
            ids = vocabulary.encode(texts, seeds.to_numpy().view(np.uint64))
            lossless = pc.equal(vocabulary.decode(ids), texts).fill_null(True)
            return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])

        return sample_pieces(text, F.xxhash64(key, F.lit(seed)))

    def encode_documents(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `token_ids`, `n_tokens` and `lossless` for each row, using `doc_id` as the sampling key.

        Duplicate rows get identical results and empty input gives empty output. Only `doc_id` and `text` are read.
        """
        encoded = docs.select(
            "doc_id", self.encode("text", "doc_id", seed).alias("sample")
        )
        n_tokens = (
            F.coalesce(F.array_size("sample.ids"), F.lit(0))
            .cast("bigint")
            .alias("n_tokens")
        )
        return encoded.select(
            "doc_id",
            F.col("sample.ids").alias("token_ids"),
            n_tokens,
            "sample.lossless",
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text; null stays null. Control tokens and null ids are skipped; invalid UTF-8 becomes U+FFFD."""
        broadcast_vocab = self._arrays

        @F.arrow_udf("string")
        def join_pieces(id_lists: pa.Array) -> pa.Array:
            return Vocabulary(**broadcast_vocab.value).decode(id_lists)

        return join_pieces(ids)


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary stored as arrays.

    `trie` is traversed one nibble at a time from root node 1; node 0 means no match. `piece_at` and `log_weight_at`
    describe the piece that ends at a node. `joined` flags the byte pairs that are adjacent in at least one piece.
    """

    spellings: pa.Array
    trie: np.ndarray
    piece_at: np.ndarray
    log_weight_at: np.ndarray
    joined: np.ndarray

    @classmethod
    def load(cls, model_file: str, alpha: float) -> Vocabulary:
        """Load the vocabulary from a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=str(model_file))
        log_weights = {
            piece: alpha * value for piece, value in log_probabilities(model).items()
        }
        fallback = {
            piece: _BYTE_LOG_WEIGHT
            for piece in range(len(model))
            if model.is_byte(piece)
        }
        if len(fallback) != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text without loss."
            )

        piece_bytes = [b""] * len(model)
        children = {}
        terminals = {}
        adjacency = np.zeros((256, 256), bool)
        for piece, log_weight in (fallback | log_weights).items():
            token, node = model.id_to_piece(piece), 1
            piece_bytes[piece] = (
                bytes.fromhex(token[3:5])
                if piece in fallback
                else token.replace("▁", " ").encode()
            )
            for nibble in piece_bytes[piece].hex():
                node = children.setdefault(
                    16 * node + int(nibble, 16), len(children) + 2
                )
            terminals[node] = piece, log_weight
            for pair in pairwise(piece_bytes[piece]):
                adjacency[pair] = True

        n_nodes = len(children) + 2
        trie = np.zeros(16 * n_nodes, np.int32)
        piece_at = np.zeros(n_nodes, np.int32)
        log_weight_at = np.full(n_nodes, -np.inf)
        trie[list(children)] = list(children.values())
        piece_at[list(terminals)], log_weight_at[list(terminals)] = zip(
            *terminals.values()
        )
        return cls(
            pa.array(piece_bytes, pa.binary()),
            trie,
            piece_at,
            log_weight_at,
            adjacency.ravel(),
        )

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Sample one segmentation per text, prepending a space to non-empty texts."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        data, text_offsets = to_utf8_buffer(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        boundaries = self._cuts(data, text_offsets)
        first_segment = np.searchsorted(boundaries, text_offsets)
        # Subtract each text's offset so that adding batch position * GOLDEN_GAMMA depends only on the position in the text.
        segment_seeds = np.repeat(
            seeds - text_offsets[:-1].astype(np.uint64) * GOLDEN_GAMMA,
            np.diff(first_segment),
        )

        piece_by_end = np.full(len(data), -1, np.int32)
        lengths = np.diff(boundaries)
        for batch in slices_by_weight(lengths, _BYTES_PER_LATTICE):
            for positions, pieces in self._sample(
                data, boundaries[batch.start : batch.stop + 1], segment_seeds[batch]
            ):
                piece_by_end[positions] = pieces
        for i in np.flatnonzero(lengths > _LONGEST_IN_STEP):
            for position, piece in self._sample_alone(
                data, *boundaries[i : i + 2].tolist(), segment_seeds[i]
            ):
                piece_by_end[position] = piece
        ends = np.flatnonzero(piece_by_end >= 0)
        offsets = np.searchsorted(ends, text_offsets).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, piece_by_end[ends], mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode lists of ids to text, removing the leading space added by `encode`."""
        offsets = sizes_to_offsets(
            pc.list_value_length(ids).fill_null(0).to_numpy()
        ).astype(np.int32)
        piece_bytes = self.spellings.take(ids.flatten()).fill_null(b"")
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes, mask=ids.is_null()), b""
        ).to_pylist()
        return pa.array(
            [
                text and text.removeprefix(b" ").decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find the boundaries no piece can span. The segments between them, mostly words, have independent lattices."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _sample(
        self, data: np.ndarray, boundaries: np.ndarray, seeds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Backward-sample a path through each short segment, yielding the last-byte positions and ids of its pieces."""
        lengths = np.where(
            np.diff(boundaries) > _LONGEST_IN_STEP, 0, np.diff(boundaries)
        ).astype(np.int16)
        buffers = [np.packbits(lengths > 0, bitorder="little"), boundaries, data]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(seeds), list(map(pa.py_buffer, buffers))
        )
        segments = segments.dictionary_encode()
        # Sort by descending length so that the segments active at any depth form a prefix of the array.
        order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        starts = boundaries[order]
        remaining = np.diff(boundaries)[order]
        codes = segments.indices.take(order).to_numpy()
        seeds = seeds[order]
        active_counts = _count_lengths_exceeding(remaining)

        # Deduplicate segments so that identical ones share a forward pass.
        unique_indices = np.empty(len(segments.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        unique_indices.sort()
        lattice_by_segment = np.argsort(codes[unique_indices])[codes]
        levels = list(
            self._forward(
                data,
                starts[unique_indices],
                _count_lengths_exceeding(remaining[unique_indices]),
            )
        )

        for depth, (nodes, cumulative) in reversed(list(enumerate(levels))):
            active = np.flatnonzero(remaining[: active_counts[depth]] == depth + 1)
            positions = starts[active] + depth
            lattices = lattice_by_segment[active]
            draws = hash_to_uniform(
                mix64(seeds[active] + positions.view(np.uint64) * GOLDEN_GAMMA)
            )
            choice = np.zeros(len(active), np.int64)
            for cdf_row in cumulative[:-1]:
                choice += cdf_row[lattices] < draws
            remaining[active] -= choice + 1
            yield positions, self.piece_at[nodes[choice, lattices]]

    def _forward(
        self, data: np.ndarray, starts: np.ndarray, active_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each depth, yield the trie nodes of the pieces ending there and their cumulative posterior probabilities.

        Both arrays have one row per piece length, starting at one byte, and one column per segment.
        """
        nodes = np.ones((1, len(starts)), np.int32)
        log_forward = np.zeros((1, len(starts)))
        for depth, count in enumerate(active_counts):
            nodes = self._step(nodes[:, :count], data[starts[:count] + depth])
            nodes = nodes[: np.flatnonzero(nodes.any(axis=1))[-1] + 1]
            log_forward = log_forward[: len(nodes), :count]
            scores = log_forward + self.log_weight_at.take(nodes)
            max_score = scores.max(axis=0)
            cumulative = np.exp((scores - max_score).astype(np.float32))
            for previous_row, row in pairwise(cumulative):
                row += previous_row
            yield nodes, cumulative / cumulative[-1]
            nodes = np.vstack([np.ones(count, np.int32), nodes])
            log_forward = np.vstack([max_score + np.log(cumulative[-1]), log_forward])

    def _sample_alone(
        self, data: np.ndarray, start: int, stop: int, seed: np.uint64
    ) -> Iterator[tuple[int, int]]:
        """Sample a single long segment. The forward pass spans the whole segment, while pieces are matched per window."""
        windows = [
            range(pos, min(pos + _BYTES_PER_WINDOW, stop))
            for pos in range(start, stop, _BYTES_PER_WINDOW)
        ]
        log_forward = array("d", [0.0])

        def accumulate_path_weights(
            pieces: list[tuple[int, float, int]],
        ) -> tuple[float, list[float]]:
            scores = [
                log_forward[piece_start - start] + log_weight
                for piece_start, log_weight, _ in pieces
            ]
            max_score = max(scores)
            return max_score, list(
                accumulate([exp(score - max_score) for score in scores])
            )

        for window in windows:
            for max_score, cumulative in map(
                accumulate_path_weights, self._pieces_ending(data, start, window)
            ):
                log_forward.append(max_score + log(cumulative[-1]))

        position = stop - 1
        for window in reversed(windows):
            pieces_by_end = self._pieces_ending(data, start, window)
            draws = hash_to_uniform(
                mix64(seed + np.array(window, np.uint64) * GOLDEN_GAMMA)
            )
            while position in window:
                pieces, draw = (
                    pieces_by_end[position - window.start],
                    draws[position - window.start],
                )
                _, cumulative = accumulate_path_weights(pieces)
                piece_start, _, piece = pieces[
                    bisect_left(cumulative, draw * cumulative[-1])
                ]
                yield position, piece
                position = piece_start - 1

    def _pieces_ending(
        self, data: np.ndarray, start: int, window: range
    ) -> list[list[tuple[int, float, int]]]:
        """For each position in a window, return the start position, log weight and id of every piece ending there."""
        pieces_by_end = [[] for _ in window]
        starts = np.arange(
            max(window.start - pc.max(pc.binary_length(self.spellings)).as_py(), start),
            window.stop,
        )
        ends = starts
        nodes = np.ones(len(starts), np.int32)
        while len(starts):
            nodes = self._step(nodes, data[ends])
            is_match = np.isfinite(self.log_weight_at[nodes]) & (ends >= window.start)
            columns = (
                starts[is_match],
                self.log_weight_at[nodes[is_match]],
                self.piece_at[nodes[is_match]],
            )
            for end, piece in zip(
                ends[is_match].tolist(), zip(*(column.tolist() for column in columns))
            ):
                pieces_by_end[end - window.start].append(piece)
            is_active = (nodes > 0) & (ends + 1 < window.stop)
            starts = starts[is_active]
            ends = ends[is_active] + 1
            nodes = nodes[is_active]
        return pieces_by_end

    def _step(self, nodes: np.ndarray, byte: np.ndarray) -> np.ndarray:
        return self.trie.take(
            16 * self.trie.take(16 * nodes + (byte >> 4)) + (byte & 15)
        )


def log_probabilities(model: SentencePieceProcessor) -> dict[int, float]:
    """Return the log probability of each non-special piece.

    Unigram models store these directly. BPE models store integer ranks, so probabilities are estimated by Zipf's law.
    """
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    scores = {
        piece: model.get_score(piece)
        for piece in range(len(model))
        if not any(check(piece) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    zipf_weights = 1 / np.arange(1, len(scores) + 1)
    return dict(zip(scores, np.log(zipf_weights / zipf_weights.sum()).tolist()))


def _count_lengths_exceeding(lengths: np.ndarray) -> np.ndarray:
    """Return an array whose element i is the number of lengths greater than i."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
