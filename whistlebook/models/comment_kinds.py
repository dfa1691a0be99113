"""Classify comments by their text, to suggest a kind where the feed provides none.

The model is multinomial naive Bayes over unigrams and bigrams. Commentary is templated, so entities are masked first
and each distinct template (`wording`) is processed once for training and once for scoring. The model is a table of
counts that stays distributed regardless of vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.text import mask_entities
from whistlebook.functions.values import surrogate_key
from whistlebook.models.holdout import is_test, is_train, match_split
from whistlebook.operators.generic.skew import top_n_per_key, lookup_join
from whistlebook.operators.pages.match_document import comment_fields
from whistlebook.operators.warehouse.staging import parse_match_documents
from whistlebook.sources.scratch import materialize

# Additive smoothing: the pseudocount for unseen term-kind pairs, and the assumed vocabulary size.
_SMOOTHING = 0.01
_VOCABULARY_SIZE = 10_000

# Matches a word, or the placeholder for a masked number, name or team.
_TOKEN_PATTERN = r"\p{L}+|[#@]|\(\)"


def classify_comment_kinds(payloads: DataFrame) -> DataFrame:
    """Fit on the training split and return the feed's kind and the predicted kind for every comment with content."""
    split = F.when(F.col("kind_id").isNull(), "unlabelled").otherwise(match_split())
    comments = (
        parse_match_documents(payloads, *comment_fields("kind_id", "content"))
        .withColumn("partido_id", surrogate_key("partido_natural_key"))
        .select("partido_id", F.inline("comments"))
        .filter(F.col("content").isNotNull())
        .withColumns({"data_split": split, "wording": mask_entities(F.col("content"))})
        .select("partido_id", "comment_pos", "data_split", "kind_id", "wording")
    )
    comments = materialize(comments, "comments")
    counts = materialize(
        comments.groupBy("wording", "data_split", "kind_id").count(), "wordings"
    )
    predictions = _predict(
        _train_naive_bayes(counts.filter(is_train())),
        counts.select("wording").distinct(),
    )
    return lookup_join(
        comments, materialize(predictions, "kinds"), ["wording"], "left"
    ).drop("wording")


def classifier_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of a baseline predicting the majority training class."""
    per_kind = predictions.groupBy("kind_id").agg(
        F.count_if(is_train()).alias("n_train"),
        F.count_if(is_test()).alias("n_test"),
        F.count_if(is_test() & (F.col("predicted_kind") == F.col("kind_id"))).alias(
            "n_right"
        ),
    )
    n_baseline_correct = F.max_by("n_test", F.struct("n_train", "kind_id"))
    return per_kind.agg(
        F.sum("n_train").alias("n_train"),
        F.sum("n_test").alias("n_test"),
        F.try_divide(F.sum("n_right"), F.sum("n_test")).alias("accuracy"),
        F.try_divide(n_baseline_correct, F.sum("n_test")).alias("baseline_accuracy"),
    )


def _with_terms(templates: DataFrame) -> DataFrame:
    """Explode each template into one row per distinct unigram or bigram (`term`), with the term count in `n_terms`.

    An empty term is added to every template so that every kind receives a score.
    """
    bigrams = F.transform(
        "words", lambda word, i: F.concat_ws(" ", word, F.get("words", i + 1))
    )
    return (
        templates.withColumn(
            "words", F.regexp_extract_all(F.lower("wording"), F.lit(_TOKEN_PATTERN), 0)
        )
        .withColumn("terms", F.array_distinct(F.concat(F.lit([""]), "words", bigrams)))
        .withColumn("n_terms", F.size("terms"))
        .withColumn("term", F.explode_outer("terms"))
    )


def _train_naive_bayes(train_df: DataFrame) -> DataFrame:
    """Return each observed term-kind pair's log weight (`evidence`), with the kind's log `prior` and per-term `cost`."""
    term_counts = (
        _with_terms(train_df)
        .groupBy("kind_id", "term")
        .agg(F.sum("count").alias("count"))
    )
    kind_stats = term_counts.groupBy("kind_id").agg(
        F.log(F.max("count")).alias("prior"),
        F.log(F.sum("count") / _SMOOTHING + _VOCABULARY_SIZE).alias("cost"),
    )
    return lookup_join(term_counts, kind_stats, ["kind_id"]).select(
        "term",
        "kind_id",
        "prior",
        "cost",
        F.log1p(F.col("count") / _SMOOTHING).alias("evidence"),
    )


def _predict(model: DataFrame, templates: DataFrame) -> DataFrame:
    """Predict the most likely kind for each template. Terms are keyed by template hash to avoid shuffling long text."""
    hashed = templates.withColumn("wording_id", F.md5("wording"))
    # Round so that floating-point summation order does not affect tie-breaking.
    score = F.round(
        F.max(F.col("prior") - F.col("n_terms") * F.col("cost")) + F.sum("evidence"), 6
    )
    term_weights = lookup_join(_with_terms(hashed), model, ["term"])
    scores = term_weights.groupBy("wording_id", "kind_id").agg(score.alias("score"))
    top_kinds = top_n_per_key(scores, ["wording_id"], [F.desc("score"), "kind_id"])
    return hashed.join(top_kinds, "wording_id").select(
        "wording", F.col("kind_id").alias("predicted_kind")
    )
