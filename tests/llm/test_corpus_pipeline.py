"""End-to-end tests for the corpus pipeline. The credential in these documents is fake."""

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.texts import generate_prose, with_conflicting_columns, write_tables
from whistlebook.llm.corpus import load_tokenizer, read_table
from whistlebook.sources.constants import create_literal_df
from whistlebook.sources.scratch import materialize

BENCHMARK_TEXT = generate_prose(900, 20)


def write_corpus(spark, data_dir, rows):
    doc_rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in rows
    ]
    docs = create_literal_df(
        spark,
        doc_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    benchmark = create_literal_df(
        spark, [(0, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    return write_tables(
        data_dir, documents=with_conflicting_columns(docs), benchmark=benchmark
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean = [
        (None, generate_prose(99)),
        *((doc_id, generate_prose(doc_id)) for doc_id in range(20)),
        (20, generate_prose(20, 30_000)),
    ]
    unmasked, masked = (
        (30, f"{generate_prose(30)} {secret} {generate_prose(31)}")
        for secret in ("password=hunter2hunter2", "[ASSIGN]")
    )
    contaminated = (40, f"{generate_prose(40)} {BENCHMARK_TEXT}")
    duplicates = [
        (50, generate_prose(1)),
        (51, generate_prose(2) + " The end."),
        clean[4],
    ]
    low_quality = [(60, None), (61, ""), (62, generate_prose(62).replace(" ", "$$$ "))]
    data_dir = write_corpus(
        spark, tmp_path, [*clean, unmasked, contaminated, *duplicates, *low_quality]
    )

    docs = input_df = read_table(spark, data_dir, "documents")
    extra_rows_by_stage = [
        [unmasked, contaminated, *duplicates],
        [unmasked, contaminated],
        [unmasked],
        [masked],
    ]
    for (name, stage), extra_rows in zip(corpus_pipeline.STAGES, extra_rows_by_stage):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert sorted(collect_sorted_rows(docs, "doc_id", "text"), key=str) == sorted(
            clean + extra_rows, key=str
        )

    assert docs.filter("n_chars != length(text)").isEmpty()
    assert corpus_pipeline.hide_secrets(
        spark, input_df.select("doc_id", "text"), data_dir
    ).columns == ["doc_id", "text"]
    encoded = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert collect_sorted_rows(
        encoded.select("doc_id", load_tokenizer(spark).decode("token_ids"))
    ) == [*clean, masked]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
