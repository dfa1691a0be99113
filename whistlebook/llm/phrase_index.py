"""A positional inverted index of a corpus, stored as Parquet, with phrase and proximity search.

The index is partitioned by document: every few megabytes of text form a segment with its own posting lists. It is
built without a shuffle, and each posting list is bounded by the segment size, however frequent the term.

A search computes term frequencies over the whole index and routes each phrase only to the segments containing its
rarest term. There the posting lists are shifted by their term's offset in the phrase and intersected, rarest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.functions.nested import struct_of
from whistlebook.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    slices_by_weight,
    iter_sorted_groups,
)
from whistlebook.llm.words import WordBatch
from whistlebook.operators.generic.skew import broadcast_if_small
from whistlebook.session import get_shuffle_partitions

# `positions` holds zero-based word positions within the segment, as ascending little-endian 32-bit integers.
_POSTINGS_SCHEMA = (
    "segment bigint, term string, frequency int, positions binary, "
    "documents array<struct<doc_id: bigint, text_hash: bigint, n_words: bigint>>"
)

# Sentinel term for document starts, safe because words are never empty. Only its rows populate `documents`.
_BOUNDARY_TERM = ""
_CANDIDATES_PER_BATCH = 1 << 19


class PhraseIndex:
    """A positional inverted index stored at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(str(path))

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 4 << 20
    ) -> PhraseIndex:
        """Index every word in `text` and write the index to `path`, which must not exist. Null text has no words."""

        def index_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
                yield from (
                    _build_posting_lists(batch[chunk], next(segment_ids))
                    for chunk in slices_by_weight(sizes, segment_bytes)
                )

        rows = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("text").alias("text_hash"),
            "text",
        )
        write_options = {
            f"parquet.enable.dictionary#{column}": "false"
            for column in ("term", "positions")
        }
        rows.mapInArrow(index_segments, _POSTINGS_SCHEMA).write.options(
            **write_options
        ).parquet(str(path))
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return each indexed row's location (`segment`, `doc_no`) with its `doc_id`, `text_hash` and `n_words`."""
        exploded = self.postings.select(
            "segment", F.posexplode("documents").alias("doc_no", "document")
        )
        return exploded.select("segment", "doc_no", "document.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return the results of `matches` with `doc_id` instead of `segment` and `doc_no`."""
        matches = self.matches(phrases, slop).join(
            self.documents(), ["segment", "doc_no"]
        )
        return matches.select("doc_id", "label", "start", "end")

    def matches(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of `phrases`, whose rows have a string `label` and an array of `words`.

        A match has the words in order within one document, with at most `slop` intervening words in total, and contains
        no shorter match. The output columns are `segment`, `doc_no`, `label`, `start` and `end` (exclusive), the last
        two being zero-based word offsets in the document. Phrases are deduplicated, and empty ones match nothing.
        """
        spark = phrases.sparkSession
        phrase_terms = (
            phrases.select("label", "words")
            .distinct()
            .select("*", F.posexplode("words").alias("offset", "term"))
        )
        query_terms = (
            phrase_terms.select("term")
            .union(spark.range(1).select(F.lit(_BOUNDARY_TERM)))
            .distinct()
        )
        postings = self.postings.join(
            broadcast_if_small(query_terms, "terms"), "term", "left_semi"
        )

        frequencies = postings.groupBy("term").agg(
            F.sum("frequency").alias("frequency")
        )
        offsets_by_frequency = F.sort_array(
            F.collect_list(struct_of(frequency="frequency", offset="offset"))
        ).offset
        plans = (
            phrase_terms.join(frequencies, "term")
            .groupBy("label", "words")
            .agg(offsets_by_frequency.alias("rarest_first"))
        )
        # The inner join drops words missing from the corpus, so filter out the phrases that contain one.
        plans = plans.filter(F.size("rarest_first") == F.size("words"))
        plans = plans.withColumn("term", F.get("words", F.get("rarest_first", 0)))
        probes = (
            postings.select("segment", "term")
            .join(broadcast_if_small(plans, "phrases"), "term")
            .drop("term")
        )

        # Each task keeps one segment's posting lists in memory at a time and streams any number of phrases.
        search_input = postings.select(
            "segment", F.lit(0).alias("length"), "term", "positions"
        )
        search_input = search_input.unionByName(
            probes.withColumn("length", F.size("words")), allowMissingColumns=True
        )
        search_input = search_input.repartition(
            get_shuffle_partitions(spark), "segment"
        ).sortWithinPartitions("segment", "length")

        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            segment = None
            for group in iter_sorted_groups(batches, ["segment", "length"]):
                for batch in group:
                    if batch["length"][0].as_py():
                        yield from segment.search(batch, slop)
                    else:
                        segment = _Segment(pa.concat_batches([batch, *group]))

        return search_input.mapInArrow(
            search_segments,
            "segment bigint, doc_no bigint, label string, start bigint, end bigint",
        )


def _build_posting_lists(docs: pa.RecordBatch, segment_id: int) -> pa.RecordBatch:
    """Build the posting lists for one segment, with the document boundary list first."""
    tokenized = WordBatch.of(docs["text"])
    encoded = tokenized.words.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    n_lists = len(encoded.dictionary) + 1
    sorted_postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    positions = np.concatenate([tokenized.offsets[:-1], sorted_postings]).astype("<u4")
    frequencies = np.concatenate([[len(docs)], np.bincount(term_ids)]).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer((4 * sizes_to_offsets(frequencies)).astype(np.int32)),
        pa.py_buffer(positions),
    ]

    doc_metadata = (
        docs.drop_columns("text")
        .append_column("n_words", pa.array(np.diff(tokenized.offsets)))
        .to_struct_array()
    )
    documents = pa.ListArray.from_arrays([0, len(docs)], doc_metadata)
    columns = {
        "segment": np.full(n_lists, segment_id),
        "term": pa.concat_arrays(
            [pa.array([_BOUNDARY_TERM]), encoded.dictionary.cast(pa.string())]
        ),
        "frequency": frequencies,
        "positions": pa.Array.from_buffers(pa.binary(), n_lists, buffers),
        "documents": pa.concat_arrays(
            [documents, pa.nulls(n_lists - 1, documents.type)]
        ),
    }
    return pa.record_batch(columns)


class _Segment:
    """A subset of one segment's posting lists, stored as a single sorted array of keys (list base + position)."""

    def __init__(self, postings: pa.RecordBatch) -> None:
        self.number = postings["segment"][0].as_py()
        self.terms = postings["term"]
        self.sizes = pc.binary_length(postings["positions"]).to_numpy() // 4
        self.firsts = sizes_to_offsets(self.sizes)
        self.positions = np.frombuffer(
            b"".join(postings["positions"].to_numpy(False)), "<u4"
        ).astype(np.int64)
        # Space the bases and both sentinels far apart so a key outside a list is never mistaken for a nearby position.
        self.bases = np.arange(len(postings)) << 36
        self.keys = np.concatenate(
            [[-1 << 62], np.repeat(self.bases, self.sizes) + self.positions, [1 << 62]]
        )
        boundary_index = self.terms.index(_BOUNDARY_TERM).as_py()
        self.doc_starts = self.positions[
            self.firsts[boundary_index] : self.firsts[boundary_index + 1]
        ]

    def search(self, phrases: pa.RecordBatch, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield the matches for a batch of equal-length phrases."""
        term_ids = (
            pc.index_in(phrases["words"].flatten(), self.terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(phrases), -1)
        )
        rarest_first = (
            phrases["rarest_first"].flatten().to_numpy().reshape(term_ids.shape)
        )
        rarest_terms = term_ids[np.arange(len(term_ids)), rarest_first[:, 0]]
        bases = self.bases[term_ids]
        n_candidates = np.where(
            (term_ids >= 0).all(axis=1), self.sizes[rarest_terms], 0
        )

        for chunk in slices_by_weight(n_candidates, _CANDIDATES_PER_BATCH):
            phrase_ids = np.repeat(
                np.arange(chunk.start, chunk.stop), n_candidates[chunk]
            )
            start = (
                self.positions[
                    concat_ranges(self.firsts[rarest_terms[chunk]], n_candidates[chunk])
                ]
                - rarest_first[phrase_ids, 0]
            )
            for offsets in rarest_first.T[1:]:
                expected = start + offsets[phrase_ids]
                has_term = (
                    self._next(bases[phrase_ids, offsets[phrase_ids]], expected - slop)
                    <= expected + slop
                )
                phrase_ids, start = phrase_ids[has_term], start[has_term]
            end = start + term_ids.shape[1]
            if slop:
                phrase_ids, start, end = self._in_order(bases, phrase_ids, start, slop)

            doc_no, last_doc_no = (
                np.searchsorted(self.doc_starts, position, "right") - 1
                for position in (start, end - 1)
            )
            columns = {
                "segment": np.full(len(phrase_ids), self.number),
                "doc_no": doc_no,
            }
            columns |= {"label": phrases["label"].take(phrase_ids)}
            columns |= {
                "start": start - self.doc_starts[doc_no],
                "end": end - self.doc_starts[doc_no],
            }
            yield pa.record_batch(columns).filter(doc_no == last_doc_no)

    def _next(self, bases: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after `position`, or a value past the segment if there is none."""
        return np.minimum(
            self.keys[np.searchsorted(self.keys, bases + position)] - bases, 1 << 33
        )

    def _in_order(
        self,
        bases: np.ndarray,
        phrase_ids: np.ndarray,
        candidate_starts: np.ndarray,
        slop: int,
    ) -> np.ndarray:
        """Return minimal ordered matches starting up to `slop` before a candidate, as phrase id, start and end rows."""
        phrase_ids = np.repeat(phrase_ids, slop + 1)
        min_start = (candidate_starts[:, None] - np.arange(slop + 1)).ravel()
        start = last = self._next(bases[phrase_ids, 0], min_start)
        for offset in range(1, bases.shape[1]):
            last = self._next(bases[phrase_ids, offset], last + 1)
        within_slop = (last - start < bases.shape[1] + slop) & (last < 1 << 33)
        matches = np.unique(
            np.vstack([phrase_ids, start, last + 1])[:, within_slop], axis=1
        )
        # Among matches that end at the same word, keep the one that starts last, since the others contain it.
        return matches[:, (np.diff(matches[::2], append=-1) != 0).any(axis=0)]
