"""Near-duplicate documents by SimHash, with candidates pruned along a ring of segments.

A fingerprint has 64 bits; two documents are linked if their fingerprints
differ in at most ``bits`` of them. The fingerprint is cut into ``bits + 1``
segments on a ring. If two fingerprints differ in at most ``bits`` places,
there is a segment from which every chain of n consecutive segments has at
most n * bits / (bits + 1) differences, rounded down: none in the first, one
in the first two, and so on. So candidates share a first segment, and one half
of the second; that is the key by which fingerprints are brought together.
Longer chains are tested on the pair before its whole distance is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.components import connected_components
from sitelabels.llm.frames import free_names, settled

SEED = 42

#: Runs of fingerprints with one key: up to SHORT they are compared shifted against themselves, all runs at once.
SHORT = 32
#: Longer ones are searched node by node, and above LONG are first divided by further bits.
LONG = 8192


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, with A-Z in lower case; 0 if it has no words."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(g, SEED) for g in grams], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    # Bytes can hold the sums of 255 rows.
    counts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc, fingerprint) for every row; null text has the fingerprint 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t or "", shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc"), simhash(F.col(text)).alias("fingerprint"))


def _edges(bits: int) -> list[int]:
    return [round(64 * i / (bits + 1)) for i in range(bits + 2)]


def ring_keys(value: Column, bits: int) -> Column:
    """Keys of a fingerprint: for each start on the ring, its segment with either half of the next."""
    cuts, keys = _edges(bits), []
    for i in range(bits + 1):
        turned = F.shiftleft(value, cuts[i]).bitwiseOR(F.shiftrightunsigned(value, 64 - cuts[i])) if i else value
        first = cuts[i + 1] - cuts[i]
        after = cuts[(i + 1) % (bits + 1) + 1] - cuts[(i + 1) % (bits + 1)] if bits else 0
        for half, (skip, width) in enumerate(((0, after // 2), (after // 2, after - after // 2))):
            segment = F.shiftrightunsigned(turned, 64 - first) if first < 64 else turned
            part = F.shiftrightunsigned(F.shiftleft(turned, first + skip), 64 - width) if width else F.lit(0).cast("long")
            keys.append(F.struct(F.lit(2 * i + half).alias("start"), segment.alias("segment"), part.alias("part")))
    return F.array(*keys[: None if bits else 1])


def _close(differing: np.ndarray, start: np.ndarray | int, bits: int) -> np.ndarray:
    """Which differences (as bits that are set) pass every chain from segment ``start``, and the whole distance."""
    cuts = np.array(_edges(bits))
    turn = cuts[start].astype(np.uint64)
    turned = (differing << turn) | (differing >> ((64 - cuts[start]) % 64).astype(np.uint64))
    passed = np.bitwise_count(turned) <= bits
    for n in range(1, bits):
        chain = (cuts[(np.asarray(start) + n) % (bits + 1) + 1] - cuts[start]) % 64
        passed &= np.bitwise_count(turned >> (64 - chain).astype(np.uint64)) <= n
    return passed


def _search(values: np.ndarray, rows: np.ndarray, start: int, bits: int, free: np.uint64) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is close among ``rows``, one for each row but the first of a connected set.

    ``free`` has the bits in which the rows can differ. Very long lists are
    divided by a part of these bits: of ``bits + 1`` parts one is equal in
    any close pair.
    """
    if len(rows) > LONG and bin(int(free)).count("1") > bits:
        places = [i for i in range(64) if int(free) >> i & 1]
        for part in range(bits + 1):
            mask = np.uint64(sum(1 << i for i in places[part :: bits + 1]))
            order = rows[np.argsort(values[rows] & mask, kind="stable")]
            held = values[order] & mask
            for group in np.split(order, np.flatnonzero(held[1:] != held[:-1]) + 1):
                if len(group) > 1:
                    yield from _search(values, group, start, bits, free & ~mask)
        return
    left = rows
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            near = _close(values[left] ^ values[node], start, bits)
            found, left = left[near], left[~near]
            yield from ((node, x) for x in found)
            reached.extend(found)


def _links(bits: int):
    """Over rows sorted by key: pairs of class ids that connect what is close within each key."""
    names = ["start", "segment", "part", "fingerprint", "class_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in names])
            if not rows.shape[1]:
                continue
            # The last key may go on in the next batch.
            new = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(0))
            cut = new[-1] + 1 if len(new) else 0
            if cut or held and (held[-1][:3, -1] != rows[:3, 0]).any():
                yield from pairs(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            held.append(rows[:, cut:])
        if held:
            yield from pairs(np.concatenate(held, axis=1))

    def pairs(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys, values, ids = rows[:3], rows[3].view(np.uint64), rows[4]
        begins = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)])
        sizes = np.diff(np.r_[begins, rows.shape[1]])
        run_of = np.repeat(np.arange(len(begins)), sizes)
        short = sizes[run_of] <= SHORT
        for shift in range(1, min(SHORT, int(sizes.max()))):
            at = np.flatnonzero(short[:-shift] & (run_of[:-shift] == run_of[shift:]))
            at = at[_close(values[at] ^ values[at + shift], keys[0, at] // 2, bits)]
            yield batch_of(ids[at], ids[at + shift])
        for i in np.flatnonzero(sizes > SHORT):
            found = list(_search(values, np.arange(begins[i], begins[i] + sizes[i]), int(keys[0, begins[i]]) // 2, bits, ~np.uint64(0)))
            if found:
                a, b = np.array(found).T
                yield batch_of(ids[a], ids[b])

    def batch_of(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3
) -> DataFrame:
    """(doc_id, ``fingerprint``, ``component_id``) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.
    Documents with one fingerprint form a class that takes part once, by its
    smallest id, so copies cost nothing. A row without an id gets the
    component of its fingerprint, or null if no row with that has an id. Ids
    are integers.
    """
    prints = settled(fingerprints(docs, doc_id, text, shingle))
    classes = prints.groupBy("fingerprint").agg(F.min("doc").alias("class_id"))
    keyed = (
        classes.where("class_id IS NOT NULL")
        .select("fingerprint", F.col("class_id").cast("long"), F.explode(ring_keys(F.col("fingerprint"), bits)).alias("key"))
        .select("key.start", "key.segment", "key.part", "fingerprint", "class_id")
    )
    key = ["start", "segment", "part"]
    links = keyed.repartition(*key).sortWithinPartitions(*key).mapInArrow(_links(bits), "a long, b long")
    components = connected_components(links)
    named = (
        classes.join(components, F.col("class_id") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("own"), F.coalesce("component", "class_id").alias("component_id"))
    )
    return prints.join(named, F.col("fingerprint") == F.col("own"), "left").select(
        F.col("doc").alias(doc_id), "fingerprint", "component_id"
    )


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat this id, one stays. Rows without an id all stay.
    """
    groups = near_duplicates(docs, doc_id, text, **settings)
    keep, = free_names(docs, "kept_id")
    kept = groups.where(F.col(doc_id) == F.col("component_id")).select(F.col(doc_id).alias(keep)).distinct()
    with_id = docs.join(kept, F.col(doc_id) == F.col(keep)).drop(keep).dropDuplicates([doc_id])
    return with_id.unionByName(docs.where(F.col(doc_id).isNull()))
