"""Removing passages that occur in several places, found as runs of consecutive sentences.

From every sentence on, the run of at least ``SPAN`` consecutive sentences and
``SPAN_WORDS`` words is hashed, and the hashes of all documents are brought
together. The first place of a run, by document id and
position, stays; sentences covered by the same run anywhere else go.

A sentence longer than ``SENTENCE_WORDS`` words counts as several. It is cut
where a word comes out smallest among its neighbours, so equal words are cut
alike whatever stands before them, and a passage is found wherever in a
sentence it begins. Of a passage that begins or ends within a sentence, a few
words may stay at that end.

Stretches of fewer than ``min_words`` covered words stay: headings, licence
lines and other short formulas are not passages.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.frames import free_names, settled

SPAN = 3
SPAN_WORDS = 15
SENTENCE_WORDS = 12
MIN_WORDS = 25
#: Words on either side with which a word is compared for a cut.
NEAR = 3

_BLANK, _STOP = (np.isin(np.arange(256), list(some)) for some in (b" \t\n\v\f\r", b".!?"))
#: A number for each byte; those of a word's bytes are added up to compare words.
_VALUES = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.where(_BLANK, np.uint64(0), (_VALUES ^ (_VALUES >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))


def _cuts(values: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """The words that are smaller than those just before them and no larger than those just after, in one sentence."""
    n = len(values) - 2 * NEAR
    middle = values[NEAR : NEAR + n]
    least = sentence[:n] == sentence[2 * NEAR :]
    for i in range(NEAR):
        least &= (middle < values[i : i + n]) & (middle <= values[NEAR + 1 + i : NEAR + 1 + i + n])
    return np.flatnonzero(least) + NEAR


def _parts(text: str | None) -> list[bytes]:
    """The sentences of a text in UTF-8; white space belongs to what follows it, at the end to the last one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    blank = np.ones(len(raw) + 2, bool)
    blank[1:-1] = _BLANK[raw]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return []
    # A sentence begins after a stop and on a new line.
    begins = np.ones(len(starts) + 1, bool)
    begins[1:-1] = _STOP[raw[ends[:-1] - 1]]
    begins[np.searchsorted(starts, np.flatnonzero(raw == 10))] = True
    first = np.flatnonzero(begins)
    sizes = np.diff(first)
    if sizes.max() > SENTENCE_WORDS:
        sentence = np.repeat(np.arange(len(sizes)), sizes)
        cuts = _cuts(np.add.reduceat(_VALUES[raw], starts), sentence)
        begins[cuts[sizes[sentence[cuts]] > SENTENCE_WORDS]] = True
        # Words that repeat each other may have no smallest one.
        at = np.arange(len(begins))
        begins[:-1] |= ((at - np.maximum.accumulate(np.where(begins, at, 0))) % SENTENCE_WORDS == 0)[:-1]
        first = np.flatnonzero(begins)
    cuts = [0, *ends[first[1:-1] - 1].tolist(), len(data)]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def sentences(text: str | None) -> list[str]:
    """The sentences of a text; put together they are the text again, unless it is only white space."""
    return [p.decode("utf-8", "surrogatepass") for p in _parts(text)]


def _run_ends(sizes: list[int], span: int) -> np.ndarray:
    """For every sentence, the end of the run that begins there; past the last sentence if there is none."""
    words = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    return np.maximum(np.searchsorted(words, words[:-1] + SPAN_WORDS), np.arange(len(sizes)) + span)


def span_hashes(text: str | None, span: int = SPAN) -> np.ndarray:
    """A hash for the run from each sentence on, as long as there is one."""
    import xxhash

    parts = [p.split() for p in _parts(text)]
    ends = _run_ends(list(map(len, parts)), span)
    digests = b"".join([xxhash.xxh64_digest(b" ".join(p)) for p in parts])
    runs = [xxhash.xxh64_intdigest(digests[8 * i : 8 * end]) for i, end in enumerate(ends[ends <= len(parts)].tolist())]
    return np.array(runs, np.uint64).view(np.int64)


def without_spans(text: str | None, starts: np.ndarray | None, span: int, min_words: int) -> tuple[str | None, int, int]:
    """The text without sentences in the runs that begin at ``starts``; the number of sentences before, and of those removed."""
    parts = _parts(text)
    if starts is None or not len(starts):
        return text, len(parts), 0
    sizes = [len(p.split()) for p in parts]
    starts = np.asarray(starts, np.int64)
    starts = starts[starts < len(parts)]
    # Runs open at their start and close at their end.
    edges = np.bincount(starts, minlength=len(parts) + 1) - np.bincount(
        np.minimum(_run_ends(sizes, span)[starts], len(parts)), minlength=len(parts) + 1
    )
    covered = np.cumsum(edges) > 0
    drop = np.zeros(len(parts), bool)
    for begin, end in np.flatnonzero(np.diff(np.r_[False, covered])).reshape(-1, 2):
        if sum(sizes[begin:end]) >= min_words:
            drop[begin:end] = True
    kept = b"".join(p for p, gone in zip(parts, drop) if not gone).decode("utf-8", "surrogatepass")
    return kept.lstrip() if drop[:1].any() else kept, len(parts), int(drop.sum())


def remove_repeated_spans(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", span: int = SPAN, min_words: int = MIN_WORDS
) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, plus ``n_sentences`` and ``n_removed``.

    Null text stays null. Rows without an id keep their text and are not
    compared. Ids are expected to be unique; rows that repeat an id are taken
    for one document, in which only the positions found in either go. Columns
    named ``n_sentences`` and ``n_removed`` are replaced.
    """

    @F.pandas_udf("array<long>")
    def hashes(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: span_hashes(t, span))

    @F.pandas_udf("text string, n_sentences long, n_removed long")
    def cleaned(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [without_spans(t, s, span, min_words) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    places = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.posexplode(hashes(F.col(text))).alias("at", "run")
    )
    # Stored, so that the join below may split the places of a very common run over tasks.
    firsts = settled(
        places.groupBy("run").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    )
    starts, key, result = free_names(docs, "span_starts", "span_doc", "span_result")
    again = (
        places.join(firsts, "run").where(F.struct("doc", "at") > F.col("first"))
        .groupBy(F.col("doc").alias(key)).agg(F.collect_set("at").alias(starts))
    )
    return (
        docs.join(again, F.col(doc_id) == F.col(key), "left")
        .withColumn(result, cleaned(F.col(text), F.col(starts)))
        .withColumns({text: F.col(f"{result}.text"), "n_sentences": F.col(f"{result}.n_sentences"), "n_removed": F.col(f"{result}.n_removed")})
        .drop(starts, key, result)
    )
