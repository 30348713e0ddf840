"""Removing lines that many documents repeat, with levelled sorted runs of line hashes.

A *run* is a stored table, sorted by line hash, of repeated lines and the
document in which each of them stays. Documents come in batches, those with the
largest ids first. Each batch is merge-joined with the runs: the lines that no
run has yet stay in this batch, in its document with the largest id, and become
a run of their own at level 0. As soon as a level holds ``FANOUT`` runs they are
merged into one run of the next level, so n batches are described by about
log(n) runs, and a new batch never rewrites all of the old ones. No line is in
two runs.

:func:`strip_lines` drops the lines in the runs from every document but the one
in which they stay. Runs can be kept for later corpora: what an earlier one has
shown to be repeated then goes from all of the new documents.

A line's key is the line without white space at both ends and with A-Z in
lower case. Hashes have 96 bits.
"""

from __future__ import annotations

import string
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.llm.frames import BLANKS, free_names, stored, text_or_empty
from sitelabels.sources.sinks import new_run_id

FANOUT = 4
MIN_CHARS = 40
MIN_DOCUMENTS = 5

HASH = ["line_hash", "line_check"]
RUN = "line_hash long, line_check int, last_doc long"


def line_key(line: Column) -> Column:
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)  # for these, lower() is the same and much faster
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def hash_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Every long enough line by its place: (``doc``, ``text_hash``, ``place`` from 1, hash); rows without an id are left out.

    Store the result to use it both for :meth:`LineRuns.add` and
    :func:`strip_lines`: hashing is most of their work.
    """
    return (
        docs.where(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(_lines(text)).alias("place", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc", "text_hash", (F.col("place") + 1).alias("place"), line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "text_hash", "place", F.xxhash64("key").alias(HASH[0]), F.hash("key").alias(HASH[1]))
    )


def _batches(lines: DataFrame, batches: int) -> Column:
    """The batch of ``doc``: from 0, which has the largest ids, in parts with about as many lines each."""
    cuts = lines.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] if batches > 1 else []
    return sum(((F.col("doc") <= cut).cast("int") for cut in cuts or []), F.lit(0))


@dataclass(frozen=True)
class LineRuns:
    """The runs under ``folder``; ``levels[n]`` has the paths of level n."""

    folder: str
    levels: tuple[tuple[str, ...], ...] = ()

    def add(self, lines: DataFrame, batches: int = 8, min_documents: int = MIN_DOCUMENTS) -> LineRuns:
        """Take in a corpus whose lines :func:`hash_lines` gave: those that at least ``min_documents`` of its documents hold.

        A line counts once for each document id. Ids are integers.
        """
        spark = lines.sparkSession
        counts = (
            lines.select("doc", *HASH).distinct().groupBy(_batches(lines, batches).alias("batch"), *HASH)
            .agg(F.count("*").alias("n_docs"), F.max("doc").alias("last_doc"))
            .repartition("batch", F.pmod(HASH[0], F.lit(64)))
        )
        path = f"{self.folder}/counts-{new_run_id()}"
        counts.write.partitionBy("batch").parquet(path)
        counts = spark.read.schema(counts.schema).parquet(path)
        repeated = stored(counts.groupBy(*HASH).agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_documents).select(*HASH), "repeated-lines")
        runs = self
        for batch in range(batches):
            runs = runs._with_batch(counts.where(F.col("batch") == batch).join(repeated, HASH, "left_semi"))
        return runs

    def _with_batch(self, lines: DataFrame) -> LineRuns:
        """One more run, of the ``lines`` that no run has, and full levels merged."""
        spark = lines.sparkSession
        new = lines.join(self.lines(spark).hint("merge"), HASH, "left_anti")
        levels = [list(level) for level in self.levels or ((),)]
        levels[0].append(self._store(new, 0))
        for n, level in enumerate(levels):
            if len(level) >= FANOUT:
                if n + 1 == len(levels):
                    levels.append([])
                levels[n + 1].append(self._store(_read(spark, level).repartition(*HASH), n + 1))
                level.clear()
        return replace(self, levels=tuple(map(tuple, levels)))

    def _store(self, lines: DataFrame, level: int) -> str:
        path = f"{self.folder}/level-{level}-{new_run_id()}"
        lines.select(*HASH, "last_doc").sortWithinPartitions(*HASH).write.parquet(path)
        return path

    def lines(self, spark: SparkSession) -> DataFrame:
        """All runs as one table: each line's hash once, and ``last_doc``, where it stays."""
        return _read(spark, [path for level in self.levels for path in level])


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(RUN).parquet(*paths) if paths else spark.createDataFrame([], RUN)


def strip_lines(
    docs: DataFrame, runs: LineRuns, doc_id: str = "doc_id", text: str = "text", hashed: DataFrame | None = None,
) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    A document whose id is null keeps all its lines. Null text counts as one
    empty line and stays null. Rows that repeat an id are cleaned alike.
    Columns named ``n_lines`` and ``n_dropped`` are replaced. ``hashed`` has
    the lines of ``docs`` if they have been hashed before.
    """
    drop, key, text_hash = free_names(docs, "drop_places", "drop_doc", "drop_text")
    dropped = (
        (hash_lines(docs, doc_id, text) if hashed is None else hashed)
        .join(runs.lines(docs.sparkSession), HASH)
        .where(F.col("doc") != F.col("last_doc"))
        .groupBy(F.col("doc").alias(key), F.col("text_hash").alias(text_hash))
        .agg(F.collect_set("place").alias(drop))
    )
    lines, kept = free_names(docs, "all_lines", "kept_places")
    return (
        docs.join(dropped, (F.col(doc_id) == F.col(key)) & (F.xxhash64(text) == F.col(text_hash)), "left")
        .withColumn(lines, _lines(text))
        .withColumn(kept, F.when(F.col(drop).isNotNull(), F.array_except(F.sequence(F.lit(1), F.size(lines)), drop)))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.when(F.col(drop).isNull(), 0).otherwise(F.size(lines) - F.size(kept)).cast("long"))
        .withColumn(text, F.when(F.col(drop).isNull(), F.col(text)).otherwise(
            F.array_join(F.transform(kept, lambda place: F.element_at(lines, place)), "\n")))
        .drop(lines, kept, drop, key, text_hash)
    )
