"""Queries that run each corpus operator on a full table, given a Spark session and a data directory.

The `sql` directory contains DuckDB reference queries for some of the results, which the tests compare against.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whistlebook.functions.nested import pushdown_barrier, count_where
from whistlebook.llm import personal_data, secret_scan, warc
from whistlebook.llm.byte_pairs import pack_token_ids
from whistlebook.llm.chats import format_chats
from whistlebook.llm.clustering import assign_clusters, fit_centroids
from whistlebook.llm.corpus import load_byte_pair_tokenizer, load_tokenizer, read_table
from whistlebook.llm.decontamination import find_contamination
from whistlebook.llm.frames import nested_literal
from whistlebook.llm.licence_model import (
    generate_labelled_paragraphs,
    train_licence_model,
)
from whistlebook.llm.licences import scan_licences
from whistlebook.llm.main_text import main_text
from whistlebook.llm.near_duplicates import near_duplicate_classes
from whistlebook.llm.phrase_index import PhraseIndex
from whistlebook.llm.quality import assess_quality
from whistlebook.llm.spans import format_spans
from whistlebook.llm.vectors import quantise
from whistlebook.llm.whitening import fit_whitening
from whistlebook.sources.scratch import new_scratch_path


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a digest of those detected by pattern alone."""
    docs = read_table(spark, data_dir, "documents")
    return _span_report(
        docs, personal_data.personal_data_spans("text"), personal_data.BASE_KINDS
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, and all confirmed notices as `family:start:end`."""
    docs = read_table(spark, data_dir, "documents")
    licences = scan_licences(
        docs, train_licence_model(generate_labelled_paragraphs(docs))
    )
    return licences.select(
        "doc_id",
        "family",
        F.array_join("families", ",").alias("families"),
        F.size("notices").cast("bigint").alias("n_notices"),
        F.round(F.array_max("notices.probability"), 4).alias("probability"),
        format_spans(
            F.transform(
                "notices", lambda notice: notice.withField("kind", notice.family)
            )
        ).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, and whether it is the cluster's representative."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def contamination_report(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    index = PhraseIndex.build(
        read_table(spark, data_dir, "documents"),
        index_dir or new_scratch_path(spark, "index"),
    )
    return find_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return the token ids of one sampled segmentation per document, and whether they decode losslessly."""
    return load_tokenizer(spark, model_file).encode_documents(
        read_table(spark, data_dir, "documents")
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each page's record metadata."""
    output_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    return warc.read_archives(spark, output_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its probability of being good and whether it passes the quality filter."""
    scored = assess_quality(
        read_table(spark, data_dir, "documents"), carry=["doc_id"]
    ).verdicts
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc.doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("p_good", 6).alias("p_good"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    articles = read_table(spark, data_dir, "pages").select(
        "page_id", "url", main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations for training, dropping any that are a prefix of a longer conversation."""
    chats = format_chats(read_table(spark, data_dir, "conversations"))
    spans = F.transform(
        "assistant_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return chats.withColumn("assistant_spans", F.array_join(spans, ","))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest of those matching a known pattern."""
    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(
        secret_scan.generate_labelled_samples(docs)
    )
    return _span_report(
        docs, secret_scan.secret_spans("text", model), secret_scan.BASE_KINDS
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, n_components: int = 32
) -> DataFrame:
    """Return the whitened coordinate for each valid embedding and principal component, with fit statistics.

    Each element c is first quantised to x = floor(64c) + 1,000,000. For n vectors that sum to S, `deviation` is the
    exact squared norm of nx - S, or null on bigint overflow.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised = quantise("embedding", 64, 1_000_000)
    vectors = embeddings.select("vec_id", pushdown_barrier(quantised).alias("x"))
    model = fit_whitening(vectors, "x", n_components)
    vectors = vectors.filter(model.space.holds("x"))
    n = F.lit(model.n).cast("bigint")
    # Collects only one row per dimension.
    sums = sorted(
        vectors.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col")).collect()
    )
    sums = nested_literal([total for _, total in sums], "array<bigint>")
    diffs = F.zip_with(
        "x", sums, lambda value, total: F.try_subtract(F.try_multiply(n, value), total)
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("bigint"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = vectors.select(
        "vec_id", deviation.alias("deviation"), model.whiten("x").alias("coordinates")
    )
    return (
        whitened.select("*", F.posexplode_outer("coordinates"))
        .dropna(subset="pos")
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            F.col("col").alias("whitened"),
            F.get(
                nested_literal(model.explained.tolist(), "array<double>"), "pos"
            ).alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 40,
    n_iterations: int = 5,
    seed: int = 2,
) -> DataFrame:
    """Return the cluster and centroid digest of each finite 64-dimensional embedding, quantised as floor(256c)."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vector = quantise("embedding", 256)
    centroids = fit_centroids(
        embeddings, "vec_id", vector, 64, n_clusters, n_iterations, seed
    )
    digests = [
        sha256(",".join(map(str, point)).encode()).hexdigest()
        for point in centroids.points.tolist()
    ]
    assignments = assign_clusters(embeddings, "vec_id", vector, centroids)
    return assignments.withColumn(
        "centroid_sha256", F.get(nested_literal(digests, "array<string>"), "cluster")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    tokenizer = load_byte_pair_tokenizer(spark, ranks_file)
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", pushdown_barrier(tokenizer.encode("text")).alias("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(pack_token_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def _span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return count_where("found", lambda span: span.kind == kind).alias(f"n_{kind}")

    base_digest = F.sha2(
        format_spans(F.filter("found", lambda span: span.kind.isin(*base_kinds))), 256
    ).alias("base_sha256")
    spans_df = docs.select("doc_id", pushdown_barrier(spans).alias("found"))
    return spans_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        base_digest,
        format_spans("found").alias("spans"),
    )
