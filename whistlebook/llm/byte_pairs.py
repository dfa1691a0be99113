"""Byte-level byte-pair encoding (BPE) and decoding, using a bucket priority queue for merges.

Text is split into pre-tokens, each of which starts as a linked list of single bytes. The adjacent pair that forms the
lowest-ranked token is merged, leftmost first, until no pair forms a token. Rescanning for that pair after every merge
would be quadratic in the pre-token length. Instead, candidate pairs are bucketed by rank, and a hierarchical bitmap
finds the lowest non-empty bucket in three steps.
"""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from whistlebook.llm.batches import sizes_to_offsets, slices_by_weight
from whistlebook.llm.frames import text_or_empty

# Pre-tokenization pattern for the 50,000-token vocabularies: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. tiktoken treats them as symbols, as it does the permanently unassigned
# code point used as their placeholder.
_NEWER_UNICODE_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD
    323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_NEWER_UNICODE_PATTERN = (
    "["
    + "".join(
        regex.sub(
            r"\w+", r"\\x{\g<0>}", _NEWER_UNICODE_LETTERS + _NEWER_UNICODE_DIGITS
        ).split()
    )
    + "]"
)
_UNASSIGNED = "\uffff"

_NONE = -1
_BYTES_PER_PASS = 1 << 20

# Size limit of the per-task pre-token cache, and the memory overhead of each entry.
_REMEMBERED_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 150


class BytePairTokenizer:
    """BPE tokenizer for Spark columns, loaded from a ranks file with one base64 token and its rank per line.

    Token ids match tiktoken's `encode_ordinary`, so special tokens are treated as ordinary text. Each row is encoded
    independently of other rows and columns.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        # The broadcast is about 1 MB; its size depends only on the vocabulary.
        self._ranks = spark.sparkContext.broadcast(read_ranks(ranks_file))
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids; empty for null or empty input. Invalid UTF-8 becomes U+FFFD."""
        ranks, pattern = self._ranks, self._pattern

        @F.arrow_udf("array<int>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Encoder(ranks.value, pattern).encode, batches)

        return encode_texts(F.make_valid_utf8(text_or_empty(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes; null if the array is null, or if any id is null or out of vocabulary."""
        ranks = self._ranks

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocab_tokens = pa.array(ranks.value, pa.binary())
            vocab_ids = pa.array(ranks.value.values(), pa.int32())
            for batch in batches:
                tokens = vocab_tokens.take(pc.index_in(batch.flatten(), vocab_ids))
                yield pc.binary_join(
                    pa.ListArray.from_arrays(
                        _list_offsets(batch), tokens, mask=batch.is_null()
                    ),
                    b"",
                )

        return decode_ids(ids)


def pack_token_ids(ids: Column | str) -> Column:
    """Pack token ids as little-endian uint32, the format training jobs memory-map. Null input gives empty bytes."""

    @F.arrow_udf("binary")
    def pack_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            buffers = [
                4 * _list_offsets(batch),
                batch.flatten().to_numpy().astype("<u4"),
            ]
            yield pa.Array.from_buffers(
                pa.binary(), len(batch), [None, *map(pa.py_buffer, buffers)]
            )

    return pack_ids(ids)


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a ranks file."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{ranks_file} lacks a token for some byte, so it cannot encode every text."
        )
    return ranks


class RankQueue:
    """Bucket priority queue. Iteration pops entries in (rank, position) order, including any pushed while iterating.

    In the bitmap, a bottom-level bit marks a non-empty bucket, and a higher-level bit a non-zero 64-bit word below it.
    """

    def __init__(self, n_ranks: int) -> None:
        self._buckets: dict[int, list[int]] = defaultdict(list)
        self._levels = [[0] * ((n_ranks + 63) >> 6)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) >> 6))
        self._lowest = n_ranks

    def push(self, rank: int, position: int) -> None:
        """Enqueue `position` with priority `rank`."""
        bucket = self._buckets[rank]
        if not bucket:
            self._lowest = min(self._lowest, rank)
            for words in self._levels:
                words[rank >> 6] |= 1 << (rank & 63)
                rank >>= 6
        heappush(bucket, position)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        while self._levels[-1][0]:
            self._lowest = rank = self._first_set()
            bucket = self._buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._clear(rank)

    def _first_set(self) -> int:
        index = 0
        for words in reversed(self._levels):
            index = index << 6 | (words[index] & -words[index]).bit_length() - 1
        return index

    def _clear(self, rank: int) -> None:
        for words in self._levels:
            words[rank >> 6] &= ~(1 << (rank & 63))
            rank >>= 6
            if words[rank]:
                return


class Encoder:
    """Per-task batch encoder. Caches the token ids of recent pre-tokens, since most of them recur."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._ranks = ranks
        self._split = regex.compile(pattern)
        if self._split.groups:
            raise ValueError("The split pattern must not have capturing groups.")
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        chunks = slices_by_weight(pc.binary_length(texts).to_numpy(), _BYTES_PER_PASS)
        encoded = [
            ids for chunk in chunks for ids in self._encode_together(texts[chunk])
        ]
        offsets = sizes_to_offsets([len(ids) // 4 for ids in encoded]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(encoded), np.int32)
        )

    def _pretokens(self, texts: pa.Array) -> Iterator[list[str]]:
        """Split each text into pre-tokens, treating letters and digits added after Unicode 16 as unassigned."""
        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_UNICODE_PATTERN, _UNASSIGNED
        )
        for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist()):
            if text == masked_text:
                yield self._split.findall(text, concurrent=False)
            else:
                yield [
                    text[match.start() : match.end()]
                    for match in self._split.finditer(masked_text)
                ]

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        if self._remembered_bytes > _REMEMBERED_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        pretokenized = list(self._pretokens(texts))
        cache_misses = list(
            set(chain.from_iterable(pretokenized)).difference(self._remembered)
        )
        for pretoken, ids in zip(
            cache_misses, self._merge([pretoken.encode() for pretoken in cache_misses])
        ):
            self._remembered[pretoken] = ids.tobytes()
            self._remembered_bytes += _CACHE_ENTRY_BYTES + len(pretoken) + 4 * len(ids)
        return [
            b"".join(map(self._remembered.__getitem__, pretokens))
            for pretokens in pretokenized
        ]

    def _merge(self, pretokens: Sequence[bytes]) -> Iterator[array]:
        """Apply BPE merges and yield each pre-token's ids. All pre-tokens share one queue to amortize bitmap searches.

        Each linked-list node is indexed by the position of its first byte. `queued_rank` holds the rank it is
        currently queued under, if any, so a queue entry with a different rank is stale.
        """
        data = b"".join(pretokens)
        get_rank = self._ranks.get
        push = self._queue.push
        offsets = [0, *accumulate(map(len, pretokens))]
        next_pos = array("i", range(1, len(data) + 1))
        prev_pos = array("i", range(-1, len(data)))
        queued_rank = array("i", [_NONE]) * len(data)

        def enqueue_pair(start: int, end: int) -> None:
            queued_rank[start] = rank = get_rank(data[start:end], _NONE)
            if rank != _NONE:
                push(rank, start)

        for pretoken, (start, end) in zip(pretokens, pairwise(offsets)):
            prev_pos[end] = _NONE
            if pretoken and pretoken in self._ranks:
                next_pos[start] = end
            else:
                for pos in range(start, end - 1):
                    enqueue_pair(pos, pos + 2)

        for rank, left in self._queue:
            if queued_rank[left] != rank:
                continue
            right = next_pos[left]
            next_pos[left] = end = next_pos[right]
            queued_rank[left] = queued_rank[right] = _NONE
            if prev_pos[end] != _NONE:
                prev_pos[end] = left
                enqueue_pair(left, next_pos[end])
            if prev_pos[left] != _NONE:
                enqueue_pair(prev_pos[left], end)

        for start, end in pairwise(offsets):
            ids = array("i")
            while start < end:
                ids.append(self._ranks[data[start : next_pos[start]]])
                start = next_pos[start]
            yield ids


def _list_offsets(list_array: pa.Array) -> np.ndarray:
    return sizes_to_offsets(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    ).astype(np.int32)
