"""Tokenization for text comparison: A-Z is lowercased, and non-alphanumeric ASCII characters are delimiters."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from whistlebook.llm.batches import sizes_to_offsets, to_utf8_buffer

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Maps each byte to its lowercase form, or to 0 if it is a delimiter.
_CASE_FOLD_TABLE = bytes(
    byte if re.match(WORD_PATTERN, chr(byte)) else 0
    for byte in bytes(range(256)).lower()
)


def extract_words(text: Column | str) -> Column:
    """Tokenize text into an array of words. Null input yields an empty array."""
    lowered = F.translate(
        F.coalesce(text, F.lit("")), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
    )
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class WordBatch:
    """A batch of tokenized texts. The words of text i are `words[offsets[i]:offsets[i + 1]]`."""

    words: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize an Arrow array of texts using the same rules as `extract_words`."""
        data, text_offsets = to_utf8_buffer(texts)
        normalized = (
            np.insert(data, text_offsets, 0).tobytes().translate(_CASE_FOLD_TABLE)
        )
        is_word_byte = np.frombuffer(normalized, np.uint8) > 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        word_data = pa.py_buffer(normalized.translate(None, b"\0"))
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(sizes_to_offsets(ends - starts)), word_data
        )
        return cls(
            words, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        )
