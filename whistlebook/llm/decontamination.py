"""Detect training documents that contain benchmark passages, using the positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.nested import array_or_empty, bind_once
from whistlebook.llm.frames import text_or_empty
from whistlebook.llm.phrase_index import PhraseIndex
from whistlebook.llm.words import extract_words
from whistlebook.operators.generic.skew import broadcast_if_small
from whistlebook.sources.scratch import new_scratch_path


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return every word n-gram of each item's `text` as `words`, with its `item_id` as the string `label`.

    An item shorter than `ngram_size` yields one n-gram, or none if it has no words. A null id becomes an empty label.
    """

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - ngram_size + 1, F.lit(1))
        )
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.slice(words, start, ngram_size)),
        )

    label = text_or_empty(F.col("item_id").cast("string"))
    return benchmark.select(
        label.alias("label"),
        F.explode(bind_once(extract_words("text"), build_ngrams)).alias("words"),
    )


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Report benchmark overlap for every indexed row, including duplicates and rows with no id or text.

    Returns `doc_id`, `text_hash`, `n_words`, `spans` (the word ranges that match benchmark n-grams), `n_hit` (the
    number of words covered by any span) and `items` (the sorted labels of the matched benchmark items).
    """
    hits = (
        index.matches(build_benchmark_ngrams(benchmark, ngram_size), slop)
        .groupBy("segment", "doc_no")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.collect_set("label").alias("items"),
        )
    )
    joined = index.documents().join(hits, ["segment", "doc_no"], "left")
    joined = joined.withColumns(
        {name: F.sort_array(array_or_empty(name)) for name in ("spans", "items")}
    )
    hit_positions = F.array_distinct(
        F.flatten(
            F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
        )
    )
    n_hit = F.size(hit_positions).cast("bigint").alias("n_hit")
    return joined.select("doc_id", "text_hash", "n_words", n_hit, "spans", "items")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` whose text contains a benchmark n-gram. Null and empty texts are kept.

    Texts of any length are searched in full, duplicates are kept or dropped together, and all columns are preserved.
    """
    index = PhraseIndex.build(docs, new_scratch_path(docs.sparkSession, "index"))
    hits = (
        find_contamination(index, benchmark, ngram_size, slop)
        .filter("n_hit > 0")
        .select("doc_id", "text_hash")
    )
    hits = broadcast_if_small(hits, "contaminated")
    join_condition = docs["doc_id"].eqNullSafe(hits["doc_id"]) & (
        F.xxhash64(docs["text"]) == hits["text_hash"]
    )
    return docs.join(hits, join_condition, "left_anti")
