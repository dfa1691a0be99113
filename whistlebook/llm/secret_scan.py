"""Secret detection in pure Spark SQL, using known patterns and a randomness score.

Two first-order character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the first. The trained
model is a single array literal, so a scan is a projection with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whistlebook.functions.nested import struct_of, bind_once
from whistlebook.llm.frames import (
    nested_literal,
    choose_by_hash,
    text_or_empty,
    sample_training_docs,
)
from whistlebook.llm.spans import mask_spans, regex_matches

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = "[0-9a-f]{32,}"

_ALPHABET = ascii_letters + digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Common key alphabets: hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "_-",
)

# Words that commonly appear in source code identifiers, paths and URLs.
_CODE_WORDS = """
abstract access adapter add address amount application array async attribute authentication background backup base
binary block buffer build cache callback change check child class client column command component configuration
connection content context controller convert copy count create current customer data default delete dependency
description development directory display document download dynamic element enable engine error event exception
execute export expression factory field file filter find format frequency function generate get global group handler
header helper history image implementation index information initialize input instance interface international item
job json key keyboard language layout length level library link list load local lock logger lookup manager map
maximum memory message method minimum model module name network new next node notification number object offset open
option output package page parameter parse path payment policy project property provider proxy public query queue
quick read register remove request resource response result review right row schedule search security service session
set size source start state storage stream string support system table task template test text thread timeout type
unknown update user util validate value version view window with worker wrapper write year zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, random versus ordinary, for each character transition."""

    log_ratios: tuple[float, ...]

    def scores(self, tokens: Column) -> Column:
        """Return each token's log-likelihood ratio in nats. A positive score means more likely random than ordinary."""

        def score_tokens(log_ratios: Column) -> Column:
            def add_log_ratio(acc: Column, transition_id: Column) -> Column:
                return acc + F.get(log_ratios, transition_id)

            return F.transform(
                tokens,
                lambda token: F.aggregate(
                    _transition_ids(token), F.lit(0.0), add_log_ratio
                ),
            )

        return bind_once(nested_literal(self.log_ratios, "array<double>"), score_tokens)


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Train both Markov chains on the `sample` and `is_random` columns, ignoring rows where either is null.

    Only the character transition table is collected to the driver. With no samples, every token scores 0.
    """
    n_chars = len(_ALPHABET)
    observed = samples.select(
        F.explode(_transition_ids(F.col("sample"))).alias("step"), "is_random"
    )
    possible = samples.sparkSession.range(n_chars**2).select(
        F.col("id").alias("step"), F.lit(None).alias("is_random")
    )
    counts = observed.union(possible).groupBy("step")
    counts = counts.agg(
        F.count_if("is_random").alias("random"),
        F.count_if(~F.col("is_random")).alias("ordinary"),
    )

    def log_probability(count_col: str) -> Column:
        count = F.col(count_col) + smoothing
        return F.log(
            count
            / F.sum(count).over(Window.partitionBy(F.floor(F.col("step") / n_chars)))
        )

    ratios = counts.select(
        "step", F.round(log_probability("random") - log_probability("ordinary"), 3)
    )
    return RandomnessModel(tuple(ratio for _, ratio in sorted(ratios.collect())))


def generate_labelled_samples(docs: DataFrame, size: int = 5000) -> DataFrame:
    """Generate synthetic training rows of `sample` and `is_random`, for use when no hand-labelled data exists.

    Produces `3 * size` random keys, `size` identifiers built from common code words, and as many again built from the
    words of about `size / 5` documents, so that the corpus's own long words score as ordinary in any language.
    """
    spark, samples_per_doc = docs.sparkSession, 5
    seed = F.col("id")
    alphabet = choose_by_hash(
        nested_literal(
            [list(chars) for chars in _KEY_ALPHABETS], "array<array<string>>"
        ),
        seed,
    )
    key = bind_once(
        alphabet, lambda chars: _sample_with_replacement(chars, F.lit(32), seed)
    )
    keys = spark.range(3 * size).select(
        F.array_join(key, "").alias("sample"), F.lit(True).alias("is_random")
    )

    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z][a-z]+(?=[\s,.])"), 0
    )
    corpus_words = (
        sample_training_docs(docs, size // samples_per_doc)
        .select("doc_id", plain_words.alias("words"))
        .select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(samples_per_doc))).alias("draw")
        )
        .filter(F.size("words") > 0)
        .select(F.xxhash64("doc_id", "draw").alias("id"), "words")
    )
    word_lists = corpus_words.union(
        spark.range(size).select("id", nested_literal(_CODE_WORDS, "array<string>"))
    )
    return keys.union(
        word_lists.select(_random_identifier(F.col("words"), seed), F.lit(False))
    )


def secret_spans(
    text: Column | str,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 12.0,
) -> Column:
    """Return the spans of secrets in a text, sorted by start and then in `KINDS` order. Null or empty text has none.

    `assign` is a credential name with its assigned value, `access` a cloud access key and `hex` a long hex string.
    `random` is any token of at least `min_length` characters that scores at least `min_score`. Within a kind, matches
    are leftmost and non-overlapping; spans of different kinds may overlap.

    Text is scanned in full regardless of length. Rows are scanned independently, so duplicate rows get the same result,
    empty input gives empty output, and other columns have no effect, regardless of their names.
    """
    text = text_or_empty(text)
    assignments = F.filter(
        regex_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 1))
        >= _MIN_ASSIGNED_LENGTH,
    )

    def filter_random_tokens(tokens: Column) -> Column:
        scores = model.scores(tokens.value)
        return F.array_compact(
            F.zip_with(
                tokens, scores, lambda token, score: F.when(score >= min_score, token)
            )
        )

    tokens = regex_matches(
        text, f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}"
    )
    matches_by_kind = (
        # Every match contains "=" or ":", and checking for those is much cheaper than running the regex.
        F.when(text.contains("=") | text.contains(":"), assignments).otherwise(
            F.array()
        ),
        regex_matches(text, _ACCESS_KEY_PATTERN),
        regex_matches(text, _HEX_KEY_PATTERN),
        bind_once(tokens, filter_random_tokens),
    )

    def add_rank(rank: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match: struct_of(start=match.start, rank=F.lit(rank), end=match.end),
        )

    spans = F.sort_array(
        F.concat(
            *(add_rank(rank, matches) for rank, matches in enumerate(matches_by_kind))
        )
    )
    kinds = nested_literal(KINDS, "array<string>")
    return F.transform(
        spans,
        lambda span: struct_of(
            kind=F.get(kinds, span.rank), start=span.start, end=span.end
        ),
    )


def mask_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Replace each secret in `text` with its kind in brackets. All rows are kept, and null text stays null."""
    return docs.withColumn(
        "text", mask_spans(F.col("text"), secret_spans("text", model))
    )


def _transition_ids(token: Column) -> Column:
    """Return the transition id of each pair of adjacent characters that are both in the alphabet."""
    char_ids = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(_ALPHABET), char)
    )
    char_ids = F.transform(
        char_ids, lambda position: F.when(position > 0, position - 1)
    )
    pair_ids = bind_once(
        char_ids,
        lambda ids: F.transform(
            ids, lambda x, i: F.get(ids, i - 1) * len(_ALPHABET) + x
        ),
    )
    return F.array_compact(pair_ids)


def _sample_with_replacement(options: Column, count: Column, seed: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), count), lambda draw: choose_by_hash(options, seed, draw)
    )


def _random_identifier(words: Column, seed: Column) -> Column:
    """Build an identifier from two to five words and an occasional number, using a common case style and separator."""
    sampled = _sample_with_replacement(
        words, 2 + F.pmod(F.hash(seed, F.lit("words")), 4), seed
    )
    number = F.right(
        F.xxhash64(seed).cast("string"), 1 + F.pmod(F.hash(seed, F.lit("digits")), 10)
    )
    with_number = F.array_insert(
        sampled, 2 + F.pmod(F.hash(seed, F.lit("place")), 2), number
    )
    phrase = F.array_join(
        F.when(F.pmod(F.hash(seed, F.lit("number")), 4) == 0, with_number).otherwise(
            sampled
        ),
        " ",
    )
    cased = bind_once(
        phrase,
        lambda s: choose_by_hash(
            F.array(F.lower(s), F.initcap(s), F.upper(s)), seed, F.lit("case")
        ),
    )
    return F.replace(
        cased,
        F.lit(" "),
        choose_by_hash(
            nested_literal(["", "", *"_-/+"], "array<string>"), seed, F.lit("joint")
        ),
    )
