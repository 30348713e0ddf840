"""The operators applied to whole tables: each job takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.llm import (
    histogram_packing, importance_resampling, language_id, learned_partitions, line_runs, piece_merges, quality_forest,
    sentence_spans, simhash_ring, slot_sharding, source_mixing, term_divergence,
)
from sitelabels.llm.frames import stored, text_or_empty
from sitelabels.sources.sinks import checkpoint_dir, new_run_id


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a job's own tables, shared by driver and executors."""
    return f"{checkpoint_dir(spark)}/{name}-{new_run_id()}"


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its lines, how many were dropped as repeated, and a digest of the rest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    hashed = stored(line_runs.hash_lines(docs), "line-hashes")
    runs = line_runs.LineRuns(_work_folder(spark, "line-runs")).add(hashed)
    return line_runs.strip_lines(docs, runs, hashed=hashed).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty("text"), 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes from it."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return source_mixing.plan_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document with its shard and its place there; the shards' bytes are nearly equal."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    maps = _work_folder(spark, "slot-maps")
    slot_sharding.store_slot_map(slot_sharding.edit_slot_map(slot_sharding.slot_sizes(docs), shards), maps)
    text = text_or_empty("text")
    sized = docs.select(
        "doc_id", slot_sharding.record_bytes("text").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return slot_sharding.assign_shards(sized, slot_sharding.load_slot_map(spark, maps), tie="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near-duplicates."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return simhash_ring.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document in pieces with their places in sequences of 2,048 tokens, and a checksum of their ids.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = histogram_packing.tokenize_pieces(_table(spark, folder, "documents"), tokenizer)
    return histogram_packing.pack_pieces(pieces).select(
        "doc_id", "start", "length", F.crc32(histogram_packing.full_ids("ids", "length")).alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language; a quarter, chosen by id, is held out from learning."""
    docs = _table(spark, folder, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    )
    model = language_id.train_language_model(docs.where("NOT held_out"))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in an earlier one, with the number of sentences removed."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_spans(docs)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text statistics and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return quality_forest.judge_quality(docs, _table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "path_length"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by its id, among all others."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return learned_partitions.nearest_neighbours(vectors.where("vec_id % 50 = 0"), vectors)


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of its token ids, and digests of ids and text.

    ``model`` is a SentencePiece model file; by default piece_bpe_32k.model in
    the folder that TOKENIZER_DIR names.
    """
    model = model or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    docs = piece_merges.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), model)
    return piece_merges.decode_ids(docs, model).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of sources differs within each language: pairs of sources, and each source's leading terms."""
    return term_divergence.source_divergence(_table(spark, folder, "documents"))


def source_divergence_sql() -> str:
    """The same in SQL for DuckDB, over a view ``documents``."""
    return Path(__file__).with_name("source_divergence.sql").read_text()


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark's texts; the twentieth that is drawn by it has ranks."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    gains = importance_resampling.bucket_gains(docs, _table(spark, folder, "benchmark"))
    scored = importance_resampling.score_documents(docs, gains).drop("text")
    return importance_resampling.draw_documents(scored).select("doc_id", "n_features", "weight", "score", "rank")
