"""Drawing the documents that are most like a target text collection.

Features are the words, word pairs and word triples of a text, hashed into a fixed
number of buckets. A bucket's gain is the logarithm of how much more often it
occurs in the target than in the documents. A document's weight is the sum of
its features' gains. Noise that depends on its id only is added, so that the
highest scores are a random draw in which heavier documents are more likely.

Texts are worked on in Arrow batches. Words become numbers of a dictionary,
neighbouring numbers form pairs, pairs and the words behind them form triples,
and each pair or triple that differs from all others in the batch is hashed
once. All texts are read twice, for the bucket counts and for the weights; in
between, only the gains of the buckets are kept.

A null text has no words. Rows are never joined, so repeated ids and rows count
as often as they stand there; equal rows get equal scores and adjoining ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.frames import free_names, settled, text_slices
from sitelabels.operators.layout import order_positions

BUCKETS = 10_000

#: Texts of about so many bytes are worked on at once.
GROUP_BYTES = 4_000_000

#: What stands between words: everything in ASCII but digits and small letters. Capitals are made small first.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(1024)
def _carry(length: int) -> np.ndarray:
    """What the four bytes of a text's CRC become when so many further bytes are read, but for what these add."""
    more = bytes(length)
    parts = []
    for byte in range(4):
        table = [0]
        for bit in range(8):
            changed = crc32(more, 1 << (8 * byte + bit)) ^ crc32(more)
            table += [x ^ changed for x in table]
        parts.append(table)
    return np.array(parts, np.int64)


class _Words:
    """The different words of a batch, as they follow others: with a blank before them."""

    def __init__(self, words: list[bytes]):
        self.crcs = np.array([crc32(b" " + w) for w in words], np.int64)
        lengths, self.length = np.unique([len(w) + 1 for w in words], return_inverse=True)
        self.carry = np.array([_carry(n) for n in lengths.astype(int).tolist()])

    def join(self, left: np.ndarray, right: np.ndarray, crcs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers for the different pairs of a left part and a next word, and the CRC of each; ``crcs`` has those of left parts."""
        pairs = pa.array(left * np.int64(len(self.crcs)) + right).dictionary_encode()
        first, word = np.divmod(pairs.dictionary.to_numpy(), len(self.crcs))
        before, found, length = crcs[first], self.crcs[word], self.length[word]
        for byte in range(4):
            found ^= self.carry[length, byte, (before >> (8 * byte)) & 255]
        return pairs.indices.to_numpy(), found


def text_features(texts: pa.Array, buckets: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For words, pairs and triples in turn: the bucket of each one, and the number of its text."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN)
    row, flat = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    there = pc.not_equal(flat, "")  # before the first and after the last word
    row, words = row[there.to_numpy(zero_copy_only=False)], flat.filter(there).dictionary_encode()
    plain = words.dictionary.cast(pa.binary()).to_pylist()
    following = _Words(plain)
    number = words.indices.to_numpy().astype(np.int64)
    part, crcs = number, np.array([crc32(w) for w in plain], np.int64)
    found, rows = [(crcs % buckets)[part]], [row]
    for n in (1, 2) if plain else ():
        inside = row[n:] == row[:-n]
        # Parts that end with their text have no next word.
        part, crcs = following.join(part[: len(inside)][inside], number[n:][inside], crcs)
        found.append((crcs % buckets)[part])
        rows.append(row[n:][inside])
        whole = np.zeros(len(inside), np.int64)
        whole[inside] = part
        part = whole
    return found, rows


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """(``bucket``, ``n``): how many features of all texts fall into each bucket that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in text_slices(batch, batch.column(0), GROUP_BYTES):
                n += np.bincount(np.concatenate(text_features(some.column(0), buckets)[0]), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], names=["bucket", "n"])

    return docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """The gain of each bucket, in thousandths: one number per bucket reaches the driver, whatever the tables' size."""
    s, t = (np.zeros(buckets), np.zeros(buckets))
    for counts, df in ((s, docs), (t, target)):
        for bucket, n in bucket_counts(df, text, buckets).collect():
            counts[bucket] = n
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = 42, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight`` and ``score``; columns of these names are replaced.

    A null id takes part in the noise as an empty one.
    """
    buckets = len(gains)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for some in text_slices(texts, texts, GROUP_BYTES):
            found, rows = text_features(some, buckets)
            sums = np.zeros((3, len(some)), np.int64)
            sums[0] = np.bincount(rows[0], minlength=len(some))
            for bucket, row in zip(found, rows):
                first = np.flatnonzero(np.diff(row, prepend=-1))
                if len(first):
                    sums[1, row[first]] += np.diff(first, append=len(row))
                    sums[2, row[first]] += np.add.reduceat(gains[bucket], first)
            parts.append(sums)
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, 1)], ["n_words", "n_features", "weight"])

    (found,) = free_names(docs, "found")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))
    return (
        docs.withColumn(found, weigh(F.col(text)))
        .withColumns({name: F.col(found)[name] for name in ("n_words", "n_features", "weight")})
        .withColumn("score", F.col("weight") + noise)
        .drop(found)
    )


def draw_documents(scored: DataFrame, percent: int = 5, min_words: int = 20, doc_id: str = "doc_id") -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3, ... for the documents drawn, null for all others.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    are drawn, rounded down: those with the highest scores, of equal ones those
    with smaller ids. The rows are sorted over all tasks, so leave texts out and
    join them to the drawn ids.
    """
    scored = settled(scored)
    (falling,) = free_names(scored, "falling")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = order_positions(able.withColumn(falling, -F.col("score")), [falling, doc_id], "rank").drop(falling)
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")).unionByName(rest)
