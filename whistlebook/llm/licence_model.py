"""Licence text classifier: logistic regression on binary unigram and bigram features.

The family model predicts which licence family a sentence names, if any. The stance model, which sees licence names
masked, predicts whether the sentence grants that licence or only negates or mentions it. Both are calibrated on a
holdout set that is split by wording, so variants of one wording never leak across the split.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain, cycle, product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from whistlebook.functions.nested import inline_structs, struct_of, bind_once
from whistlebook.llm import licence_texts
from whistlebook.llm.frames import (
    nested_literal,
    choose_by_hash,
    text_or_empty,
    sample_training_docs,
)
from whistlebook.sources.constants import create_literal_df
from whistlebook.sources.scratch import materialize

UNKNOWN = "unknown"

_TEMPERATURES = tuple(round(1.25**step, 3) for step in range(-4, 8))
_UNKNOWN_OFFSETS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)

# For the stance model, each run of licence name tokens is replaced with a single mask token.
_NAME_WORDS = set(
    re.findall("[a-z0-9]+", " ".join(chain(*licence_texts.NAMES.values())).lower())
) - {"license", "by"}
NAME_WORD = f"(?:cc by|{'|'.join(sorted(_NAME_WORDS))}|v?[0-9]+)"
_NAME = f"(?<![^ ]){NAME_WORD}(?![^ ])(?: (?:{NAME_WORD}|license)(?![^ ]))*+"
_MAX_LABEL_WORDS = 2

# The span from a negation through a closely following name is replaced with a different mask token.
_NEGATED = "(?<![^ ])(?:not|never|cannot|no longer|nothing|neither|nor|[a-z]+n t)(?: [^ §]+){0,7} §"

# Oversample each standard notice so it has about the same weight as a name across all its generated sentences.
_NOTICE_REPEATS = 24


@dataclass(frozen=True)
class LicenceModel:
    """Parameters for calibrated logits: one per entry in `families` (unknown first), followed by the grant logit.

    The logits are the `intercepts` plus the `weights` of each in-vocabulary `gram`. `calibration` holds the temperature
    and unknown-class offset selected for each regression.
    """

    families: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame
    calibration: tuple[tuple[float, float], ...]


def word_bigrams(words: Column) -> Column:
    """Return the distinct bigrams in an array of words."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.array_distinct(F.array_compact(bigrams))


def tokenize_licence_text(text: Column | str) -> Column:
    """Split text into lowercase tokens, normalising "licence" to "license"."""
    normalised = F.replace(
        F.lower(text_or_empty(text)), F.lit("licence"), F.lit("license")
    )
    return F.regexp_extract_all(normalised, F.lit(r"[\p{L}\p{N}]+"), 0)


def extract_family_ngrams(text: Column | str) -> Column:
    """Extract the family model's features: the distinct unigrams and bigrams in the text."""
    return bind_once(
        tokenize_licence_text(text),
        lambda words: F.array_union(words, word_bigrams(words)),
    )


def extract_stance_ngrams(sentence: Column | str) -> Column:
    """Extract the stance model's features: unigrams and bigrams with names masked, plus a flag for short labels.

    Each feature is prefixed with a tilde to avoid collisions with those from `extract_family_ngrams`.
    """

    def build_features(words: Column) -> Column:
        label_flag = F.array_compact(
            F.array(F.when(F.size(words) <= _MAX_LABEL_WORDS, "#"))
        )
        ngrams = F.array_union(F.concat(words, label_flag), word_bigrams(words))
        return F.transform(ngrams, lambda ngram: F.concat(F.lit("~"), ngram))

    masked = F.regexp_replace(
        F.array_join(tokenize_licence_text(sentence), " "), _NAME, "§"
    )
    return bind_once(
        F.split(F.regexp_replace(masked, _NEGATED, "¬"), " "), build_features
    )


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def normalise(exps: Column) -> Column:
        total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total, lambda denominator: F.transform(exps, lambda x: x / denominator)
        )

    return bind_once(
        bind_once(
            logits, lambda arr: F.transform(arr, lambda x: F.exp(x - F.array_max(arr)))
        ),
        normalise,
    )


def generate_labelled_paragraphs(docs: DataFrame, corpus_size: int = 1000) -> DataFrame:
    """Generate synthetic training data for `train_licence_model` when no hand-labelled data is available.

    The data covers the standard notices and every licence name in sentences that grant, negate or mention it. One
    sentence is also sampled from each of about `corpus_size` documents; real notices among them are rare enough to
    ignore. Each is added twice, unchanged and with a name inserted, so the model learns that a name alone is no grant.
    """
    texts = licence_texts
    subjects = cycle(licence_texts.SUBJECT_PHRASES)
    negations = cycle(licence_texts.NEGATION_PHRASES)
    rows = []
    for family, names in (texts.NAMES | {UNKNOWN: texts.OTHER_NAMES}).items():
        for name, template in product(names, texts.PLACINGS):
            clause = f"{template.format(name)}."
            rows += [
                (f"{next(subjects)} is {clause}", family, True, template),
                (clause, family, True, template),
            ]
            rows.append(
                (
                    f"{next(subjects)} {next(negations)} {clause}",
                    family,
                    False,
                    template,
                )
            )
            next(subjects)
        pairs = product(names, texts.GRANTS + texts.MENTIONS)
        rows += [
            (template.format(name), family, template in texts.GRANTS, template)
            for name, template in pairs
        ]
    for family, sentences in (texts.NOTICES | {UNKNOWN: texts.LOOK_ALIKES}).items():
        rows += [
            (sentence, family, family != UNKNOWN, None) for sentence in sentences
        ] * _NOTICE_REPEATS

    synthetic_df = create_literal_df(
        docs.sparkSession,
        rows,
        "paragraph string, family string, grants boolean, wording string",
    )
    names = [
        {"name": name, "family": family}
        for family in texts.NAMES
        for name in texts.NAMES[family]
    ]
    sampled_df = sample_training_docs(docs, corpus_size).select(
        choose_by_hash(F.split("text", r"(?<=[.!?])\s+|\n"), "doc_id").alias("wording"),
        choose_by_hash(
            nested_literal(names, "array<struct<name: string, family: string>>"),
            "doc_id",
            F.lit("name"),
        ).alias("named"),
    )
    with_article = F.concat(
        choose_by_hash(
            nested_literal(["the ", "the ", "a ", ""], "array<string>"), "wording"
        ),
        "named.name",
    )
    mention = F.array_insert(
        F.split("wording", " "), 1 + F.pmod(F.hash("wording", "named"), 5), with_article
    )
    original = struct_of(paragraph="wording", family=F.lit(UNKNOWN))
    variants = inline_structs(
        [
            original,
            struct_of(paragraph=F.array_join(mention, " "), family="named.family"),
        ]
    )
    return synthetic_df.union(sampled_df.select(variants, F.lit(False), "wording"))


def train_licence_model(
    labelled_df: DataFrame, max_features: int = 3000, penalty: float = 1e-4
) -> LicenceModel:
    """Train the family and stance models on a bounded table of sentences (`paragraph`) labelled with a `family`.

    Text that names no family is labelled "unknown". `grants` indicates whether the sentence grants the licence, and
    defaults to true for every known family. Rows with the same `wording` (by default the paragraph) are held out
    together, and rows with a null wording are never held out. Rows with a null in the other three columns are dropped.

    A trial model, fitted with a quarter of the wordings held out, is used to calibrate the logits on unseen wordings.
    That calibration is then applied to the final model, which is fitted on all rows.
    """
    defaults = {"grants": F.col("family") != UNKNOWN, "wording": F.col("paragraph")}
    df = labelled_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in labelled_df.columns
        }
    )
    df = df.dropna(subset=["paragraph", "family", "grants"])
    df = df.repartition(1).withColumn(
        "n_variants", F.count("*").over(Window.partitionBy("wording"))
    )
    wording_rank = F.dense_rank().over(
        Window.partitionBy("n_variants").orderBy("wording")
    )
    df = (
        df.withColumn("turn", wording_rank)
        .sortWithinPartitions("family", "paragraph")
        .select(
            "family",
            "grants",
            "wording",
            (F.isnotnull("wording") & (F.col("turn") % 4 == 0)).alias("held_out"),
            extract_family_ngrams("paragraph").alias("naming"),
            extract_stance_ngrams("paragraph").alias("stance"),
        )
    )
    df = materialize(df, "labelled").coalesce(1)
    families = (
        UNKNOWN,
        *sorted(set(df.agg(F.collect_set("family")).first()[0]) - {UNKNOWN}),
    )
    family_index = (
        F.array_position(nested_literal(families, "array<string>"), F.col("family")) - 1
    )
    task_dfs = [
        df.select(
            "wording",
            "held_out",
            label.cast("int").alias("label"),
            F.col(ngram_col).alias("grams"),
        )
        for label, ngram_col in ((family_index, "naming"), (F.col("grants"), "stance"))
    ]
    train_dfs = [*task_dfs, *(task_df.filter("NOT held_out") for task_df in task_dfs)]
    # Fit sequentially: each iteration allocates megabytes of buffers on the driver, and GC cannot keep up in parallel.
    models = [_fit(train_df, max_features, penalty) for train_df in train_dfs]
    calibration = tuple(map(_calibrate, models[2:], task_dfs))

    family_logits, stance_logits = map(_logits_by_ngram, models, calibration)
    logits = {ngram: [*weights, 0.0] for ngram, weights in family_logits.items()}
    for ngram, (no_grant_logit, grant_logit) in stance_logits.items():
        logits.setdefault(ngram, [0.0] * (len(families) + 1))[-1] = (
            grant_logit - no_grant_logit
        )
    intercepts = tuple(logits.pop(None))
    weights_df = materialize(
        _build_weight_table(df.sparkSession, logits).coalesce(1), "weights"
    )
    return LicenceModel(families, intercepts, weights_df, calibration)


def _fit(rows: DataFrame, max_features: int, penalty: float) -> PipelineModel:
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=max_features, minDF=3
    )
    regression = LogisticRegression(
        family="multinomial", regParam=penalty, standardization=False, tol=1e-3
    )
    return Pipeline(stages=[vectorizer, regression]).fit(rows)


def _calibrate(trial: PipelineModel, rows: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and first-class offset that minimise log loss on the holdout set.

    Labels are smoothed as in Platt scaling: with n positive wordings held out, the target is (n + 1) / (n + 2).
    Otherwise a perfectly classified holdout set would push the probabilities to 0 and 1.
    """
    scored_df = _predict_logits(trial, rows.filter("held_out"))
    smoothing = (
        rows.filter("held_out AND label > 0")
        .agg(1 / (F.count_distinct("wording") + 2))
        .scalar()
    )
    grid = [
        {"temperature": temp, "offset": offset}
        for temp, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
    ]
    grid = F.inline(
        nested_literal(grid, "array<struct<temperature: double, offset: double>>")
    )

    def calibrate_logit(logit: Column, i: Column) -> Column:
        return logit / F.col("temperature") + F.when(i == 0, F.col("offset")).otherwise(
            0.0
        )

    def log_loss(label_prob: Column) -> Column:
        return -(1 - F.col("doubt")) * F.log(label_prob + 1e-12) - F.col(
            "doubt"
        ) * F.log(1 - label_prob + 1e-12)

    grid_df = scored_df.select("label", "logits", smoothing.alias("doubt")).select(
        "*", grid
    )
    mean_loss = F.avg(
        bind_once(
            F.get(softmax(F.transform("logits", calibrate_logit)), "label"), log_loss
        )
    ).alias("loss")
    best = (
        grid_df.groupBy("temperature", "offset")
        .agg(mean_loss)
        .orderBy("loss", "temperature", "offset")
        .first()
    )
    return (best.temperature, best.offset) if best else (1.0, 0.0)


def _predict_logits(fit: PipelineModel, rows: DataFrame) -> DataFrame:
    """Return the `label` and uncalibrated `logits` for each row.

    Avoids the model's own `transform`, which would send its training summary to the executors. The summary references
    the session, which Spark cannot serialise once it has observed a metric.
    """
    logits = _logits_by_ngram(fit, (1.0, 0.0))
    logit_sums = [
        F.zeroifnull(F.sum(F.get("weights", i))) + intercept
        for i, intercept in enumerate(logits.pop(None))
    ]
    ngrams_df = rows.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "gram", F.explode_outer("grams")
    )
    weighted_df = ngrams_df.join(
        _build_weight_table(rows.sparkSession, logits), "gram", "left"
    )
    return weighted_df.groupBy("row", "label").agg(F.array(*logit_sums).alias("logits"))


def _build_weight_table(
    spark: SparkSession, logits: dict[str, list[float]]
) -> DataFrame:
    """Build a DataFrame of n-gram weights. A literal would be repeated in every plan description the driver retains."""
    return create_literal_df(
        spark, list(logits.items()), "gram string, weights array<double>"
    )


def _logits_by_ngram(
    fit: PipelineModel, calibration: tuple[float, float]
) -> dict[str | None, list[float]]:
    """Map each n-gram to its contribution to the calibrated logits, with the intercepts under the key None."""
    (vectorizer, regression), (temperature, offset) = fit.stages, calibration
    weights = (
        np.vstack(
            [
                regression.interceptVector.toArray(),
                regression.coefficientMatrix.toArray().T,
            ]
        )
        / temperature
    )
    weights[0, 0] += offset
    return dict(zip([None, *vectorizer.vocabulary], weights.round(4).tolist()))
