"""Text metrics computed in pure Spark SQL, and the rules that use them to vote on quality."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from whistlebook.functions.nested import count_where, struct_of, bind_once
from whistlebook.llm.frames import text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_TERMINAL_PUNCTUATION = '.!?:…。"”»)'
_NGRAM_SIZE = 5

# Captures the next malformed word. Well-formed words are letters with optional quotes or brackets and one punctuation mark.
_MALFORMED_WORD_PATTERN = r"""\G(?:\s*+["“«(¿¡]?+\p{L}[\p{L}\p{M}'’-]*+["”»)]?+[.,;:!?]?+["”»)]?+(?!\S))*+\s*+(\S++)"""


@dataclass(frozen=True)
class QualityRule:
    """Votes good if `measure`, a SQL expression over the counts, is at most `good`, and bad if it exceeds `bad`.

    Abstains if the value is between the thresholds or null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        value = F.expr(self.measure)
        return F.when(value <= self.good, 1).when(value > self.bad, -1).otherwise(0)


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.05, 0.15),
    QualityRule(
        "punctuation",
        "try_divide(word_chars - n_letters - n_digits, word_chars)",
        0.07,
        0.11,
    ),
    QualityRule("odd_words", "try_divide(n_odd_words, n_words)", 0.15, 0.35),
    QualityRule(
        "letterless_words", "try_divide(n_letterless_words, n_words)", 0.1, 0.3
    ),
    QualityRule("capitals", "try_divide(n_capitals, n_letters)", 0.15, 0.5),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.05, 0.4),
    QualityRule(
        "word_length", "abs(ln(try_divide(word_chars, n_words) / 5))", 0.3, 0.7
    ),
    QualityRule("repeated_passages", "try_divide(n_repeat_words, n_words)", 0.1, 0.2),
    QualityRule(
        "repeated_lines",
        "IF(n_lines > 2, try_divide(n_dup_lines, n_lines), NULL)",
        0.1,
        0.35,
    ),
    QualityRule("stutter", "try_divide(n_stutters, n_words)", 0.05, 0.25),
    QualityRule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.15,
        0.24,
    ),
    QualityRule(
        "unfinished_lines", "1 - try_divide(n_finished_lines, n_lines)", 0.3, 0.7
    ),
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of all counts as bigints. Words are split on ASCII whitespace; null text has no words.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by
    a repeated 5-gram. `n_odd_words` counts malformed words: anything other than letters with ordinary punctuation.
    """
    text = text_or_empty(text)

    def compute_counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        residual_chars = parts.marks
        malformed_words = parts.odd
        word_chars = F.length(F.concat_ws("", words))
        fields = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": _count_characters(residual_chars, _SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words, parts.hashes),
            "n_distinct_words": F.size(F.array_distinct(parts.hashes)),
            "n_stutters": F.size(
                F.filter(
                    parts.hashes,
                    lambda word_hash, i: word_hash == F.get(parts.hashes, i - 1),
                )
            ),
            "n_odd_words": F.size(malformed_words),
            "n_letterless_words": count_where(
                malformed_words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_letters": word_chars
            - F.length(residual_chars)
            + _count_characters(residual_chars, r"\p{L}\p{M}"),
            "n_capitals": _count_characters(residual_chars, r"\p{Lu}"),
            "n_digits": _count_characters(residual_chars, r"\p{N}"),
            "n_lines": F.size(lines),
            "n_finished_lines": count_where(
                lines, lambda line: _last_character(line).isin(*_TERMINAL_PUNCTUATION)
            ),
        }
        return struct_of(
            **{name: value.cast("bigint") for name, value in fields.items()}
        )

    def extract_parts(words: Column) -> Column:
        return struct_of(
            words=words,
            hashes=F.transform(words, lambda word: F.xxhash64(word)),
            lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
            # Prose is mostly a-z and whitespace, so stripping those makes the other character classes cheap to count.
            marks=F.regexp_replace(text, r"[a-z\s]+", ""),
            odd=F.regexp_extract_all(text, F.lit(_MALFORMED_WORD_PATTERN), 1),
        )

    return bind_once(
        bind_once(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), extract_parts),
        compute_counts,
    )


def _last_character(line: Column) -> Column:
    return F.substring(F.rtrim(line, F.lit(" \t\r")), -1, 1)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _repeated_words(words: Column, hashes: Column) -> Column:
    """Count words covered by repeated n-grams. Only candidates with matching hashes are compared as strings."""
    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)

    def pack_sort_key(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(F.get(hashes, start + offset) for offset in range(_NGRAM_SIZE))
        )
        return F.shiftleft(ngram_hash, 32) + start

    # Pack 32 bits of the n-gram hash and the start index into one bigint, because numbers sort much faster than structs.
    candidates = _filter_duplicate_keys(
        F.transform(starts, pack_sort_key), lambda key: F.shiftright(key, 32)
    )
    ngrams = F.transform(
        F.transform(candidates, lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int")),
        lambda start: struct_of(
            window=F.concat_ws(" ", F.slice(words, start + 1, _NGRAM_SIZE)), start=start
        ),
    )
    repeated_starts = F.sort_array(
        _filter_duplicate_keys(ngrams, lambda ngram: ngram.window).start
    )

    def count_covered_words(sorted_starts: Column) -> Column:
        increments = F.transform(
            sorted_starts,
            lambda start, i: F.least(
                start - F.get(sorted_starts, i - 1), F.lit(_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        F.size(words) > _NGRAM_SIZE, bind_once(repeated_starts, count_covered_words)
    ).otherwise(0)


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose `key` occurs more than once. Sorting the items must also order them by `key`."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return bind_once(F.sort_array(items), select_duplicates)
