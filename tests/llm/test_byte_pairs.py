"""Byte-pair encoding, against tiktoken and against searching for every merge anew."""

import os
import random
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise, product
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.compare import executed_plan, collect_rows, collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_prose,
    generate_random_texts,
    write_tables,
)
from whistlebook.llm import byte_pairs
from whistlebook.llm.byte_pairs import SPLIT_PATTERN, Encoder, RankQueue, read_ranks
from whistlebook.llm.corpus import load_byte_pair_tokenizer
from whistlebook.llm.queries import byte_pair_round_trip
from whistlebook.sources.constants import create_literal_df

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\0",
    "\x1c",
    "\xa0",
    "the",
    "ing",
    "'s",
    "'",
    "é",
    "é",
    "語",
    "🦩",
    "½",
    "12",
    "=",
    "a",
]


def load_tiktoken_encoding(name):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"))
    return ranks, tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(text, ranks):
    parts = [text] if text in ranks else [bytes([byte]) for byte in text]
    while pairs := [
        (ranks[a + b], at)
        for at, (a, b) in enumerate(pairwise(parts))
        if a + b in ranks
    ]:
        at = min(pairs)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("n_ranks", [1, 64, 65, 4097, 300_000])
def test_the_queue_serves_like_a_heap_while_it_is_filled(n_ranks):
    draw = random.Random(0)
    queue = RankQueue(n_ranks)
    heap = [(n_ranks - 1, 0)]
    queue.push(*heap[0])
    for served, entry in enumerate(queue):
        assert entry == heappop(heap)
        for _ in range(2 * (served < 2000)):
            heappush(heap, pushed := (draw.randrange(n_ranks), draw.randrange(50)))
            queue.push(*pushed)
    assert heap == []


@pytest.mark.parametrize("seed", range(10))
def test_a_merge_may_make_a_pair_of_lower_rank(seed):
    spellings = [
        bytes(letters)
        for size in range(2, 6)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + 97 * at
        for at, token in enumerate(random.Random(seed).sample(spellings, 40))
    }
    texts = generate_random_texts("aab", 200, 40, seed)
    assert Encoder(ranks).encode(pa.array(texts)).to_pylist() == [
        reference_bpe_encode(one.encode(), ranks) for one in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_ids_are_those_of_the_library_whatever_is_remembered(name):
    ranks, library = load_tiktoken_encoding(name)
    texts = [
        *generate_random_texts(TEXT_FRAGMENTS, 2000, 12),
        "<|endoftext|>",
        "a" * 5001,
        " " * 3000,
        "".join(generate_random_texts("aet", 99, 99)),
    ]
    with patch.multiple(byte_pairs, _REMEMBERED_BYTES=20_000, _BYTES_PER_PASS=500):
        assert Encoder(ranks).encode(
            pa.array(texts)
        ).to_pylist() == library.encode_ordinary_batch(texts)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_every_code_point_is_of_the_same_kind_as_in_the_library(kind):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    library = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    (ids,) = Encoder(BYTE_RANKS, kind).encode(pa.array([text])).to_pylist()
    assert (
        set(bytes(ids).decode()) ^ set(library.decode(library.encode_ordinary(text)))
        == set()
    )


def test_letters_and_digits_of_a_later_unicode_are_split_as_the_library_does():
    ranks, library = load_tiktoken_encoding("byte_bpe_50k")
    texts = generate_random_texts(
        [*TEXT_FRAGMENTS, "\u088f", "\U000323b0", "\U00011de0", "\uffff"], 2000, 12
    )
    assert Encoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_a_very_long_pretoken_takes_work_in_proportion():
    ranks, library = load_tiktoken_encoding("byte_bpe_50k")
    text = "".join(random.Random(0).choices("aethns", k=40_000))
    with patch.object(byte_pairs, "heappop", wraps=heappop) as served:
        (ids,) = Encoder(ranks).encode(pa.array([text])).to_pylist()
    assert ids == library.encode_ordinary(text)
    assert served.call_count < 3 * len(text)


def test_the_stored_documents_and_odd_rows(spark, corpus, tmp_path):
    _, library = load_tiktoken_encoding("byte_bpe_50k")
    odd = [None, "", "\0", generate_prose(1, 300_000), "z" * 20_000]
    rows = (
        [(None, "twice")] * 2
        + collect_sorted_rows(corpus, "doc_id", "text")
        + list(enumerate(odd, 10**6))
    )

    def expected(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result = byte_pair_round_trip(
        spark, write_tables(tmp_path, documents=documents(spark, rows))
    )
    assert collect_sorted_rows(result) == [
        expected(doc_id, text or "") for doc_id, text in rows
    ]
    assert executed_plan(result).count("encode_texts") == 1


def test_odd_ids_and_broken_text(spark):
    tokenizer = load_byte_pair_tokenizer(spark)
    lists = create_literal_df(
        spark,
        list(zip([[1169, 127], [], None, [None], [-1], [50256]])),
        "ids array<int>",
    )
    assert collect_rows(lists.select(tokenizer.decode("ids"))) == [
        (b"the\xc3",),
        (b"",),
        *[(None,)] * 4,
    ]
    # Made up for the test: a byte that UTF-8 never holds.
    broken = F.lit(b"a\xff").cast("string")
    assert collect_rows(
        spark.range(1).select(tokenizer.decode(tokenizer.encode(broken)))
    ) == [("a�".encode(),)]


def test_no_documents(spark, tmp_path):
    assert (
        collect_rows(
            byte_pair_round_trip(
                spark, write_tables(tmp_path, documents=documents(spark, []))
            )
        )
        == []
    )


def test_a_missing_setting_or_byte_is_named(spark, tmp_path, monkeypatch):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a token"):
        load_byte_pair_tokenizer(spark, tmp_path / "ranks")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        load_byte_pair_tokenizer(spark)
