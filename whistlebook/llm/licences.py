"""Detect licence notices in pure Spark SQL. A classifier predicts licence families and template matching confirms them.

A paragraph may name several licences, so each sentence is scored, as is each alternative within a sentence. Their
n-grams are broadcast-joined to the model weights, so only in-vocabulary n-grams are shuffled.

Confirmation requires matching a minimum fraction of a template's bigrams. Each template has a few cue words that occur
in so many of its bigrams that the threshold cannot be met without one. Text with no cue word would be unknown
regardless of the prediction, so it is filtered out before scoring.
"""

from __future__ import annotations

import re
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.functions.nested import array_or_empty, struct_of, bind_once
from whistlebook.llm import licence_texts
from whistlebook.llm.frames import nested_literal, create_literal_df
from whistlebook.llm.licence_model import (
    NAME_WORD,
    UNKNOWN,
    LicenceModel,
    extract_family_ngrams,
    tokenize_licence_text,
    softmax,
    extract_stance_ngrams,
    word_bigrams,
)
from whistlebook.llm.spans import prefix_sums
from whistlebook.operators.generic.skew import lookup_join
from whistlebook.sources.scratch import materialize

# A newline ends a paragraph after a blank line or the end of a sentence. Any other newline is treated as a line wrap.
_PARAGRAPH_BREAK = r"\n(?<=[.!?\n][ \t\r]{0,8}\n)"
_SENTENCE_BREAK = r"(?<=[.!?])\s+(?=[\p{Lu}©])"
_ALTERNATIVE_BREAK = r"(?i)\s(?:and/or|and|or)\s|[/;]"

# A notice may also follow an unpunctuated line, such as code. A newline before a licence name is only a line wrap.
_SENTENCE_START_NEWLINE = rf"\n(?=\p{{Lu}})(?!(?i:{NAME_WORD})\b)"

# Common words, used as cues only when a template has no other candidates.
_STOP_WORDS = frozenset("a and be by in is no of or the this to under with".split())


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Classify each sentence or alternative that contains a cue word, returning one row for each.

    Rows carry `doc_id` and the paragraph's `start` and `end` offsets in code points. `predicted` is the most likely
    family, with ties going to the last by name. `probability` is the joint probability that it is named and granted.
    `similarity` is the highest fraction of bigrams matched in any of that family's templates. `family` is the
    prediction if both meet their thresholds, otherwise unknown. Null and empty texts produce no rows, and duplicate
    input rows are deduplicated.
    """

    def to_span(paragraph: Column, next_start: Column) -> Column:
        return struct_of(
            start=next_start - 1 - F.length(paragraph),
            end=next_start - 1,
            text=paragraph,
        )

    def add_offsets(paragraphs: Column) -> Column:
        next_starts = prefix_sums(
            F.transform(paragraphs, lambda paragraph: F.length(paragraph) + 1)
        )
        return F.zip_with(paragraphs, next_starts, to_span)

    has_cue = _has_cue("text", min_similarity)
    paragraphs_df = docs.filter(has_cue).select(
        "doc_id",
        F.inline_outer(bind_once(F.split("text", _PARAGRAPH_BREAK), add_offsets)),
    )
    sentences_df = paragraphs_df.withColumn(
        "text", F.explode_outer(F.split("text", _SENTENCE_BREAK))
    ).filter(has_cue)
    sentences_df = sentences_df.withColumn(
        "text", _explode_text_and_parts(_SENTENCE_START_NEWLINE)
    ).filter(has_cue)
    sentences_df = materialize(
        sentences_df.withColumn("sentence", F.xxhash64("text")), "sentences"
    )
    parts_df = sentences_df.withColumn(
        "text", _explode_text_and_parts(_ALTERNATIVE_BREAK)
    ).filter(has_cue)
    parts_df = parts_df.withColumn("part", F.xxhash64("text"))

    # Both broadcasts are bounded in size, by the model's feature count and the hard-coded templates.
    templates_df = _build_template_table(docs.sparkSession)
    template_ngrams_df = templates_df.select(
        F.explode(F.flatten("templates")).alias("gram")
    )
    vocab_df = F.broadcast(
        model.weights.unionByName(template_ngrams_df, allowMissingColumns=True)
    )

    def add_weights(logits: Column, weights: Column) -> Column:
        return F.zip_with(logits, weights, lambda logit, weight: logit + weight)

    def compute_logits(df: DataFrame, ngrams: Column) -> DataFrame:
        matched_df = df.withColumn("gram", F.explode_outer(ngrams)).join(
            vocab_df, "gram"
        )
        features = F.sort_array(F.collect_set(F.struct("gram", "weights"))).alias(
            "known"
        )
        logits = F.aggregate(
            F.array_compact("known.weights"),
            nested_literal(model.intercepts, "array<double>"),
            add_weights,
        )
        return (
            matched_df.groupBy(*df.drop("text").columns)
            .agg(features)
            .withColumn("logits", logits)
        )

    join_keys = ["doc_id", "start", "end", "sentence"]
    grant_prob = (1 / (1 + F.exp(-F.element_at("logits", -1)))).alias("granted")
    stances_df = compute_logits(sentences_df, extract_stance_ngrams("text")).select(
        *join_keys, grant_prob
    )
    probs = softmax(F.slice("logits", 1, len(model.families)))
    families = nested_literal(model.families, "array<string>")
    top_family = F.array_max(
        F.zip_with(
            probs, families, lambda prob, name: struct_of(named=prob, predicted=name)
        )
    )
    predictions_df = compute_logits(parts_df, extract_family_ngrams("text")).select(
        *join_keys, "known.gram", F.inline(F.array(top_family))
    )

    overlaps = F.transform(
        "templates",
        lambda ngrams: F.size(F.array_intersect(ngrams, "gram")) / F.size(ngrams),
    )
    scored_df = (
        lookup_join(predictions_df, stances_df, join_keys)
        .join(F.broadcast(templates_df), "predicted", "left")
        .withColumns(
            {
                "probability": F.col("named") * F.col("granted"),
                "similarity": F.coalesce(F.array_max(overlaps), F.lit(0.0)),
            }
        )
    )
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("similarity") >= min_similarity
    )
    family = F.when(is_confirmed, F.col("predicted")).otherwise(UNKNOWN).alias("family")
    return scored_df.select(
        "doc_id", "start", "end", "predicted", "probability", "similarity", family
    )


def scan_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return `doc_id`, the confirmed `notices` in order, their `families` and a primary `family` for each input row.

    `family` comes from the first non-proprietary notice, falling back to any notice and then to unknown. A paragraph
    yields one notice per family, sorted by name. Texts are never truncated, and null or empty texts are unknown. Rows
    with the same id, including a null id, get the same notices. Only `doc_id` and `text` are read, and empty input
    produces empty output.
    """
    confirmed_df = classify_paragraphs(docs, model).filter(F.col("family") != UNKNOWN)
    max_scores = (F.max(name).alias(name) for name in ("probability", "similarity"))
    confirmed_df = confirmed_df.groupBy("doc_id", "start", "end", "family").agg(
        *max_scores
    )
    notice = F.struct("start", "end", "family", "probability", "similarity")
    notices_df = confirmed_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(notice)).alias("notices")
    )
    joined_df = lookup_join(docs.select("doc_id"), notices_df, ["doc_id"], "left")
    joined_df = joined_df.withColumn("notices", array_or_empty("notices"))
    family_names = F.col("notices.family")
    family = F.coalesce(
        F.get(F.array_remove(family_names, "proprietary"), 0),
        F.get(family_names, 0),
        F.lit(UNKNOWN),
    )
    families = F.sort_array(F.array_distinct(family_names))
    return joined_df.select(
        "doc_id", family.alias("family"), families.alias("families"), "notices"
    )


def select_cue_words(min_similarity: float) -> list[str]:
    """Return the cue words. A text needs at least one to reach a positive `min_similarity` with any template."""
    cues = set()
    for template in chain(
        *licence_texts.NAMES.values(), *licence_texts.NOTICES.values()
    ):
        words = re.findall(r"[^\W_]+", template.lower())
        ngrams = set(pairwise(words)) or {tuple(words)}
        for word in sorted(words, key=lambda word: (word in _STOP_WORDS, -len(word))):
            if sum(map(cues.isdisjoint, ngrams)) / len(ngrams) >= min_similarity:
                cues.add(word)
    return sorted(cues)


def _has_cue(text_col: str, min_similarity: float) -> Column:
    cues = nested_literal(select_cue_words(min_similarity), "array<string>")
    return (
        F.arrays_overlap(tokenize_licence_text(text_col), cues)
        if min_similarity > 0
        else F.lit(True)
    )


def _explode_text_and_parts(separator: str) -> Column:
    return F.explode_outer(F.array_union(F.array("text"), F.split("text", separator)))


def _build_template_table(spark: SparkSession) -> DataFrame:
    """Build a table of the bigrams in each name and notice per `predicted` family. One-word names use the unigram."""
    names = licence_texts.NAMES
    notices = licence_texts.NOTICES
    rows = [
        {"predicted": key, "texts": [*names.get(key, ()), *notices.get(key, ())]}
        for key in names | notices
    ]

    def extract_ngrams(text: Column) -> Column:
        return bind_once(
            tokenize_licence_text(text),
            lambda words: F.when(F.size(words) > 1, word_bigrams(words)).otherwise(
                words
            ),
        )

    texts_df = create_literal_df(spark, rows, "predicted: string, texts: array<string>")
    return texts_df.select(
        "predicted", F.transform("texts", extract_ngrams).alias("templates")
    )
