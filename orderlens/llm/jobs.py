"""Runnable jobs of the text operators: ``job(spark, data_dir)`` reads the
tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``
from a folder and returns one result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    decontamination,
    jaccard_join,
    packing,
    quality_outliers,
    secret_scan,
    sharding,
    substring_dedup,
    topk_search,
    toxicity,
    warc,
    wavelet,
)
from orderlens.llm.encoding import tokenizer_json
from orderlens.sources.tables import read_table
from orderlens.storage import fresh_workspace


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal sizes, numbered within each."""
    placed = sharding.balance_shards(read_table(spark, data_dir, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to wavelet matrix files and digest what the files hold."""
    folder = fresh_workspace(spark, "llm/wavelet")
    docs = read_table(spark, data_dir, "documents")
    files = wavelet.write_token_shards(docs, folder, tokenizer_json(), end_id=2)
    return wavelet.read_token_shards(spark, folder, files)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens with little padding."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json(), end_id=0, room=1024)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents. A fifth of them, by a checksum of their key,
    is held out: neither their labels nor their texts are learned from."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = toxicity.train_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels").where(~held_out))
    score = toxicity.toxicity_score(spark, model)("text")
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers, names and units."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold."""
    folder = fresh_workspace(spark, "llm/warc")
    index = warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc.read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates and its number of links."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that occur earlier, as digests."""
    kept = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts per pattern and where all findings are."""
    docs = read_table(spark, data_dir, "documents")
    found = secret_scan.scan_secrets(docs, secret_scan.train_network(docs))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda s: s["kind"] != "model")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined("findings").alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of all documents, and which keep to their language and source."""
    return quality_outliers.judge_quality(read_table(spark, data_dir, "documents"))
