"""Packing documents into training sequences of a fixed length, planned on a histogram of lengths.

Documents are turned into token ids and cut into pieces of at most one
sequence. The plan needs only how many pieces have each length, at most one
row per token of a sequence: lengths are taken longest first, and each piece
goes into the shortest pack so far. Equal packs are counted, not listed, so
the plan has the same size for a thousand pieces and for a billion. The r-th
piece of a length then finds its place in the plan by its rank.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sitelabels.llm.frames import encode_by_word, settled, stored, text_slices

if TYPE_CHECKING:
    from tokenizers import Encoding

LENGTH = 2048

#: Pieces of one length are ranked in so many parts.
RANK_PARTS = 64

#: Each Python worker keeps the ids of about so many words for its next texts.
KNOWN_WORDS = 150_000

#: New words are encoded in texts of so many.
JOINED_WORDS = 2_000

#: Texts of about so many bytes are encoded at once.
GROUP_BYTES = 3_000_000


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class WordTokens:
    """Token ids of texts, worked out word by word.

    Tokenizers that drop white space give a text the ids of its words one after
    the other, so each different word of a call is encoded once. Others, told by
    a trial, encode every text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        trial = "Ab, cd  Efgh.\nij's É1 "
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.by_word = ids(trial) == [i for word in re.split("[ \n]", trial) for i in ids(word)]
        # Latin letters have lower-case forms one by one; a comma or stop after a letter or digit is a token of its own.
        self.caseless = self.by_word and ids("ABCÉ") == ids("abcé") and ids("abc, é. 1.") == ids("abc , é . 1 .")
        self.uneven = re.compile(r"[.,](?<=[^ \t-\r\x85\xa0a-zß-öø-ÿ0-9][.,])(?:\s|\Z)").search  # a stop or comma after another sign

    def _spaced(self, text: str) -> str:
        """The text with a blank between parts that have their ids by themselves; fewer different ones if case and stops allow it."""
        if self.caseless and is_latin(low := text.lower()) and not self.uneven(low):
            return f"{low} ".replace("\n", " ").replace(". ", " . ").replace(", ", " , ")
        return text.replace("\n", " ")

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many in one call."""
        plain, others = [], []
        for word in words:
            (plain if word.isalpha() else others).append(word)
        for some in batched(plain, JOINED_WORDS):
            # Words joined to one text are encoded faster. Its parts are numbered; as many parts as words means that no word was cut.
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            if found.word_ids and found.word_ids[-1] == len(some) - 1:
                self._keep(some, found)
            else:
                others += some
        for some in batched(others, 200):
            self._keep(some, self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False))

    def _keep(self, words: Sequence[str], found: Encoding) -> None:
        """Remember the ids of words that were encoded together."""
        data, start = np.array(found.ids, "<u4").tobytes(), 0
        ends = 4 * np.cumsum(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)))
        for word, end in zip(words, ends.tolist()):
            self.known[word], start = data[start:end], end

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words behind each other, and how many each has."""
        if len(self.known) > KNOWN_WORDS:
            # Words met again will be met again; most others were in one text only.
            self.known = {w: self.known[w] for w in words if w in self.known}
        self._learn([w for w in words if w not in self.known])
        found = [self.known[w] for w in words]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        ids, ends = encode_by_word(pa.array(map(self._spaced, texts), pa.large_string()), self._encode)
        return np.split(ids, ends[1:-1])


@lru_cache(maxsize=2)
def load_tokens(path: str) -> WordTokens:
    """The tokenizer at ``path``, read once by every Python worker."""
    return WordTokens(path)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 1,
    length: int = LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Documents as pieces of token ids: the id, ``start``, ``length``, ``doc_tokens``, ``ids``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    Each document ends with ``end_id``, so an empty or null text is one token.
    Pieces have ``length`` tokens, a document's last one may have fewer.
    ``ids`` holds little-endian unsigned numbers, of 16 bits if the vocabulary
    allows it, which halves what packing has to move; see :func:`full_ids`.
    """
    key = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(tokenizer)
        kind = "<u2" if max(tokens.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4"
        for whole in batches:
            for batch in text_slices(whole, whole.column(1), GROUP_BYTES):
                rows: list[tuple] = []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for row, ids in enumerate(tokens(texts) if texts else []):
                    ids = np.append(ids, end_id).astype(kind)
                    total = len(ids)
                    rows += [(row, s, min(length, total - s), total, ids[s : s + length].tobytes()) for s in range(0, total, length)]
                row, start, size, total, ids = map(list, zip(*rows)) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, size, total)), pa.array(ids, pa.binary())],
                    names=[doc_id, "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {key}, start long, length long, doc_tokens long, ids binary")


@F.arrow_udf(BinaryType())
def full_ids(ids: pa.Array, length: pa.Array) -> pa.Array:
    """``ids`` of so many tokens as little-endian unsigned 32-bit numbers."""
    ids = ids.cast(pa.binary())
    ends = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    data = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]] if len(ids) else b""
    if not len(data) or len(data) == 4 * pc.sum(length).as_py():
        return ids
    wide = data.view("<u2").astype("<u4")
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(2 * (ends - ends[0])), pa.py_buffer(wide)])


def plan_packs(histogram: Iterable[tuple[int, int]], length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Places for pieces, from (piece length, count) pairs.

    Returns rows (piece length, first rank, sequences, first sequence, offset):
    pieces of that length from that rank on go into so many sequences in turn,
    from that sequence on, at that offset and then one after the other.
    """
    packs: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # tokens so far: (how many, their pieces)
    totals: list[int] = []

    def put(total: int, count: int, pieces: tuple) -> None:
        if total not in packs:
            heapq.heappush(totals, total)
        packs[total].append((count, pieces))

    for size, left in sorted(histogram, reverse=True):
        while left:
            if totals and totals[0] + size <= length:
                total = totals[0]
                count, pieces = packs[total].pop()
                if not packs[total]:
                    del packs[heapq.heappop(totals)]
                taken = min(count, left)
                if count > taken:
                    put(total, count - taken, pieces)
                put(total + size, taken, (*pieces, (size, 1)))
                left -= taken
            else:
                # New packs take as many pieces of this length as fit; only the last may have room for more.
                each = min(length // size, left)
                put(each * size, left // each, ((size, each),))
                left %= each
    ranks: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for total in sorted(packs):
        for count, pieces in packs[total]:
            offset = 0
            for size, each in pieces:
                places.append((size, ranks[size], count, sequence, offset))
                ranks[size] += count * each
                offset += size * each
            sequence += count
    return places


def pack_pieces(pieces: DataFrame, doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``; all other columns stay.

    Needs the columns ``start`` and ``length``. Pieces are stored before they
    are ranked. Pieces of equal id and start, as repeated documents have, get
    their places in any order.
    """
    spark = pieces.sparkSession
    kept = stored(pieces.withColumn("part", F.pmod(F.xxhash64(doc_id, "start"), F.lit(RANK_PARTS))), "pieces", "zstd")
    counts = settled(kept.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = counts.groupBy("length").agg(F.sum("n")).collect()  # one row per length
    places = spark.createDataFrame(
        plan_packs(map(tuple, histogram), length), "length long, first_rank long, sequences long, sequence long, offset long"
    )
    by_length = places.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first_rank", "sequences", "sequence", "offset"))).alias("places")
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy(doc_id, "start")) - 1
    return (
        kept.withColumn("rank", rank)
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .join(F.broadcast(by_length), "length")  # one row per length
        .withColumn("place", F.element_at(F.filter("places", lambda p: p["first_rank"] <= F.col("rank")), -1))
        .withColumn("rank", F.col("rank") - F.col("place.first_rank"))
        .withColumn("sequence_id", F.col("place.sequence") + F.col("rank") % F.col("place.sequences"))
        .withColumn("offset", F.col("place.offset") + F.floor(F.col("rank") / F.col("place.sequences")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def token_sequences(packed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """(``sequence_id``, ``ids``, ``pieces``): the token ids of each sequence, and which pieces they come from.

    ``pieces`` holds ``offset``, the document's id, ``start`` and ``length``, in
    the order of the sequence.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", doc_id, "start", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
