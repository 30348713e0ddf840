"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the source
tables, and works on all documents that the stage before it kept. All but the
last return the columns of ``documents``. :func:`run` stores what each stage
returns in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.llm import histogram_packing, line_runs, quality_forest, simhash_ring, source_mixing
from sitelabels.llm.frames import stored
from sitelabels.sources.sinks import checkpoint_dir, new_run_id


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality_forest.judge_quality(docs, labels).where("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them repeat; ``n_chars`` follows the new text."""
    hashed = stored(line_runs.hash_lines(docs), "line-hashes")
    runs = line_runs.LineRuns(f"{checkpoint_dir(spark)}/line-runs-{new_run_id()}").add(hashed)
    stripped = line_runs.strip_lines(docs, runs, hashed=hashed)
    return stripped.withColumn(
        "n_chars", F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return simhash_ring.keep_one_each(docs, shingle=3, bits=3)


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated, or left out, until sources have their target shares."""
    return source_mixing.mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 2,048 token ids, each with the pieces of documents that it holds."""
    pieces = histogram_packing.tokenize_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    sequences = histogram_packing.token_sequences(histogram_packing.pack_pieces(pieces))
    length = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, piece: n + piece["length"])
    return sequences.withColumn("ids", histogram_packing.full_ids("ids", length))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    work = f"{checkpoint_dir(spark)}/corpus-{new_run_id()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
