"""How far the word use of sources differs within a language.

Texts repeat the same chunks between white space over and over, so terms are
not looked for in the texts. Each document's chunks are counted and the counts
summed for each source. They are then brought together by chunk, every chunk
that differs from all others is cut into terms once, and the chunk's counts go
to its terms.

A language keeps the terms that enough of its documents hold. Each source gives
every kept term a share, in parts of a billion and with one occurrence added, and
shares are compared by ``(p - q)² / q`` in whole numbers:

* part ``pair``: a source against each other source of its language, summed over all kept terms;
* part ``term``: the terms that a source uses more than its language does.

Nulls in language, source or text count as empty. Every row is a document of its
own, also where ids repeat or are null: rows are numbered as they are read, so
``docs`` should come from files. Ties are ordered by name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.llm.frames import stored, text_or_empty, text_slices

#: What stands between terms: everything in ASCII but letters. Capitals are made small first.
BETWEEN = r"[\x00-\x60\x7B-\x7F]+"

#: Texts of about so many bytes are counted at once.
GROUP_BYTES = 16_000_000

#: Occurrences and documents of a chunk or term in a source. ``first_doc`` and ``last_doc`` name its one or two
#: documents; if there are more, which is all that matters then, both are null.
COUNTS = "n long, first_doc long, last_doc long"


def _summed(names: list[pa.DictionaryArray], n: np.ndarray, first: np.ndarray, last: np.ndarray) -> list[pa.Array]:
    """One row for each combination of ``names``: the names, and the columns of COUNTS. 0 stands for a null document."""
    key = np.zeros(len(n), np.int64)
    for name in names:
        key = key * len(name.dictionary) + name.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    at = order[starts]
    columns = [name.dictionary.take(name.indices.take(pa.array(at))) for name in names]
    if not len(at):
        return columns + [pa.array([], pa.int64())] * 3
    n, first, last = n[order], first[order], last[order]
    low, high = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
    lows, highs = (np.repeat(x, np.diff(starts, append=len(n))) for x in (low, high))
    more = (lows == 0) | ((first != lows) & (first != highs)) | ((last != lows) & (last != highs))
    more = np.logical_or.reduceat(more, starts)
    return columns + [pa.array(np.add.reduceat(n, starts)), pa.array(low, mask=more), pa.array(high, mask=more)]


def _chunk_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts of the chunks in a batch of (lang, source, document's number from 1, text)."""
    words = pc.ascii_split_whitespace(batch.column(3))
    chunks = pc.list_flatten(words).dictionary_encode()
    size = max(len(chunks.dictionary), 1)
    # Each document's chunks, counted.
    pairs, n = np.unique(pc.list_parent_indices(words).to_numpy() * size + chunks.indices.to_numpy(), return_counts=True)
    row, chunk = np.divmod(pairs, size)
    doc = batch.column(2).to_numpy()[row]
    groups = [batch.column(i).dictionary_encode().take(pa.array(row)) for i in (0, 1)]
    columns = _summed([*groups, pa.DictionaryArray.from_arrays(pa.array(chunk), chunks.dictionary)], n, doc, doc)
    return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "chunk", "n", "first_doc", "last_doc"])


def _term_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts of the terms in a batch of chunk counts; equal chunks stand together, and each is cut once."""
    chunks = batch.column(2).dictionary_encode()
    parts = pc.split_pattern_regex(pc.ascii_lower(chunks.dictionary), BETWEEN)
    terms, chunk = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    there = pc.not_equal(terms, "")  # before the first and after the last term
    terms, chunk = terms.filter(there).dictionary_encode(), chunk[there.to_numpy(zero_copy_only=False)]
    # Every row of counts once for each term of its chunk.
    first, many = np.searchsorted(chunk, np.arange(len(chunks.dictionary))), np.bincount(chunk, minlength=len(chunks.dictionary))
    of_row = chunks.indices.to_numpy()
    row = np.repeat(np.arange(len(of_row)), many[of_row])
    place = np.arange(len(row)) - np.repeat(np.cumsum(many[of_row]) - many[of_row], many[of_row])
    term = terms.take(pa.array(first[of_row[row]] + place))
    groups = [batch.column(i).dictionary_encode().take(pa.array(row)) for i in (0, 1)]
    counts = [pc.fill_null(batch.column(i), 0).to_numpy()[row] for i in (3, 4, 5)]
    return pa.RecordBatch.from_arrays(_summed([*groups, term], *counts), names=["lang", "source", "term", "n", "first_doc", "last_doc"])


def count_chunks(docs: DataFrame) -> DataFrame:
    """For each language, source and chunk of the ``docs`` of a batch: COUNTS. A chunk may come from several batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(_chunk_counts, text_slices(batch, batch.column(3), GROUP_BYTES))

    rows = docs.select(
        text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source"),
        (F.monotonically_increasing_id() + 1).alias("doc"), text_or_empty("text").alias("text"),
    )
    return rows.mapInArrow(run, f"lang string, source string, chunk string, {COUNTS}")


def count_terms(chunks: DataFrame, min_documents: int = 3) -> DataFrame:
    """(``lang``, ``term``, ``n``, ``sources``): kept terms, with their occurrences in each source that has them.

    ``min_documents`` is 3 at most, as COUNTS tell apart no larger numbers.
    """
    if not 1 <= min_documents <= 3:
        raise ValueError("min_documents must be 1, 2 or 3")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_term_counts, batches)

    terms = chunks.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(run, f"lang string, source string, term string, {COUNTS}")
    # A document belongs to one source. The count of a row goes with its first document.
    one = lambda doc, n: F.struct(F.col(doc).alias("doc"), n.alias("n"))
    first, second = one("first_doc", F.col("n")), one("last_doc", F.lit(0).cast("long"))
    docs = F.when(F.col("first_doc") < F.col("last_doc"), F.array(first, second)).otherwise(F.array(first))
    return (
        terms.repartition("lang", "term")  # serves all three groupings
        .select("lang", "source", "term", F.inline(docs))
        .groupBy("lang", "term", "source", "doc").agg(F.sum("n").alias("n"))
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("doc").isNull(), 3).otherwise(1)).alias("n_docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("n_docs") >= min_documents)
        .select("lang", "term", "n", "sources")
    )


def shares(n: np.ndarray, total: np.ndarray, kept: int) -> np.ndarray:
    """Shares of terms with ``n`` of ``total`` occurrences among ``kept`` terms, never 0: a long division, three digits at a time."""
    whole, rest = np.divmod(n + 1, total + kept)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + kept)
        whole = whole * 1000 + digits
    return 1 + whole


def language_groups(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per language: occurrences ``total``, ``kept`` terms, and its ``groups`` (source, occurrences) by name."""
    found = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = docs.select(text_or_empty("lang").alias("lang"), text_or_empty("source").alias("source")).distinct()
    none = F.lit(0).cast("long")
    return (
        every.join(found, ["lang", "source"], "left")
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", none).alias("total")))).alias("groups"))
        .join(terms.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("kept")), "lang", "left")
        .select("lang", "groups", F.coalesce("total", none).alias("total"), F.coalesce("kept", none).alias("kept"))
    )


def _compared(rows: pa.RecordBatch, top: int) -> Iterator[tuple[str, pa.Array, pa.Array, np.ndarray]]:
    """For terms of one language, as (part, sources, items, values): sums for each two sources, and each source's leading terms."""
    total, kept = (rows.column(i)[0].as_py() for i in (4, 5))
    groups = rows.column(6)[0].values
    names, totals = groups.field("source"), groups.field("total").to_numpy()
    cells = rows.column(3).flatten()
    n = np.zeros((len(rows), len(names)), np.int64)
    n[pc.list_parent_indices(rows.column(3)).to_numpy(), pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("n").to_numpy()
    p, q = shares(n, totals, kept), shares(rows.column(2).to_numpy(), total, kept)
    for i, source in enumerate(names):
        other = p[:, [i]]
        yield "pair", names, pa.repeat(source, len(names)), ((p - other) ** 2 // other).sum(0)
        used = np.flatnonzero((n[:, i] > 0) & (p[:, i] > q))
        value = (p[used, i] - q[used]) ** 2 // q[used]
        if len(used) > top:  # all that are as good as the last one of these
            best = value >= np.partition(value, -top)[-top]
            used, value = used[best], value[best]
        yield "term", pa.repeat(source, len(used)), rows.column(1).take(pa.array(used)), value


def source_divergence(docs: DataFrame, min_documents: int = 3, top: int = 200) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``), see the module's description.

    Part ``pair`` has every pair of sources of a language, part ``term`` the
    ``top`` terms of each source. Other columns of ``docs`` are not used.
    """
    terms = stored(count_terms(count_chunks(docs), min_documents), "term-counts")
    groups = stored(language_groups(docs, terms), "language-groups")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                for part, source, item, value in _compared(batch.filter(pc.equal(batch.column(0), lang)), top):
                    columns = [pa.repeat(lang, len(value)), source, pa.repeat(part, len(value)), item, pa.array(value)]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "part", "item", "value"])

    rows = terms.join(groups, "lang").select("lang", "term", "n", "sources", groups["total"], "kept", "groups")
    found = stored(rows.mapInArrow(run, "lang string, source string, part string, item string, value long"), "compared")
    others = groups.select("lang", F.explode("groups.source").alias("source"), F.col("groups.source").alias("item"))
    pairs = (
        others.select("lang", "source", F.explode("item").alias("item"), F.lit("pair").alias("part"), F.lit(0).cast("long").alias("value"))
        .unionByName(found.where("part = 'pair'"))  # languages without kept terms have zeros only
        .where("source <> item").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    leading = found.where("part = 'term'").withColumn("rank", rank).where(F.col("rank") <= top)
    return pairs.withColumn("rank", rank).unionByName(leading)
