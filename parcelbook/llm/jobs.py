"""Each operator applied to a whole stored table.

Every job takes the session and a folder of Parquet tables and returns one
row per input row, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelbook.llm import (
    byte_bpe,
    chat_format,
    decontaminate,
    exact_search,
    license_scan,
    line_quality,
    personal_data,
    simhash_dedup,
    substring_dedup,
    toxicity,
    web_archive,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words earlier documents already hold, and a digest of the rest."""
    kept = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the text they decode to."""
    vocabulary = vocabulary or byte_bpe.default_vocabulary()
    rows = byte_bpe.decode(byte_bpe.encode(_table(spark, tables_dir, "documents"), vocabulary), vocabulary)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _held_out(folds: int, fold: int):
    """Rows whose label no model sees: one fold by the CRC-32 of the id's text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def _graded(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs, labels, held_out = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _held_out(5, 0)
    model = toxicity.train(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return _graded(toxicity.score(docs, model), held_out)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with each item and the share of it that they hold."""
    return decontaminate.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Plain conversations as training texts: sizes and digests read back from the formatted text."""
    rows = chat_format.conversations(chat_format.linear_threads(turns))
    said = F.array_join(F.transform(chat_format.read_turns(F.col("text")), lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = chat_format.read_loss(F.col("text"), F.col("loss_spans"))
    return rows.select(
        F.col("tree_id").alias("conv_id"), F.size(chat_format.read_turns(F.col("text"))).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then look each one up in the index and read its record back."""
    pages = _table(spark, tables_dir, "pages")
    return web_archive.read_captures(pages, *web_archive.archive(pages))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five greatest inner products of every fiftieth vector with all others."""
    vectors = exact_search.quantized(_table(spark, tables_dir, "embeddings"))
    return exact_search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out to measure it."""
    docs, labels, held_out = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"), _held_out(3, 1)
    chain = line_quality.train(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return _graded(line_quality.score(docs, chain), held_out)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how often exact patterns find each kind of personal data, and where any stands."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = personal_data.personal_data(docs, personal_data.train(docs))
    exact = F.filter("spans", lambda s: s.exact)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    kinds = F.transform(exact, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed(exact), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, which license notices stand in it and where the plain ones begin and end."""
    return license_scan.scan(_table(spark, tables_dir, "documents"))
