"""SentencePiece encoding and decoding, with the merges of many words done at once.

A text is cut into words, each with the blanks before it. No piece of the
vocabulary runs from one word into the next, so every different word of a batch
is encoded once. All words lie behind each other in one array of symbols, at
first their characters. Each round finds the best pair of neighbours in every
word, merges all of its occurrences there from the left, and closes the gaps,
until no word has a pair that makes a piece.

The ids are those of the sentencepiece library, for BPE models with byte
fallback that put a blank before the text and change nothing else in it.
:class:`PieceModel` refuses other models.
"""

from __future__ import annotations

import heapq
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.frames import encode_by_word, text_slices

BLANK = "▁"

#: The rank of a pair that makes no piece.
NEVER = np.iinfo(np.int32).max

#: Words of more symbols are merged pair by pair: rounds would pass over them too often.
LONG_WORD = 4096

#: Texts are encoded in groups of about so many bytes.
GROUP_BYTES = 8_000_000

#: Texts that show whether a model is of the kind described above. Made up for this purpose.
TRIALS = ["", " ", "Ab  c's d.\n\té漢字 \U0001f642", "   x▁ y ", "1234 ﬁ É"]


class PieceModel:
    """The vocabulary of a model file as arrays."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = p = SentencePieceProcessor(model_file=path)
        self.begin, self.end = p.bos_id(), p.eos_id()
        ids = range(p.vocab_size())
        texts = [p.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.n = len(texts)
        self.known = {texts[i]: i for i in plain}
        if any(BLANK in x.lstrip(BLANK) or " " in x for x in self.known) or any(c not in self.known for x in self.known for c in x):
            raise ValueError(f"{path}: pieces that run over words, or characters without a piece")
        self.of_char = np.full(0x110000, -1, np.int32)
        for x, i in self.known.items():
            if len(x) == 1:
                self.of_char[ord(x)] = i
        self.of_byte = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.rank = np.unique([-p.get_score(i) for i in ids], return_inverse=True)[1].astype(np.int32)
        self._set_pairs()
        # What each id stands for in a decoded text.
        self.control = np.array([p.is_control(i) for i in ids])
        self.starts_blank = np.array([x.startswith(BLANK) for x in texts])
        text_of = {int(i): bytes([b]) for b, i in enumerate(self.of_byte)} | {i: texts[i].replace(BLANK, " ").encode() for i in plain}
        self.text_of = pa.array([text_of.get(i) or p.decode([i]).encode() for i in ids], pa.binary())
        if [x.tolist() for x in self.encode(TRIALS)] != p.encode(TRIALS, add_bos=True, add_eos=True):
            raise ValueError(f"{path}: not a BPE model with byte fallback and plain text")

    def _set_pairs(self) -> None:
        """The piece that each pair of neighbours makes."""
        pairs = {}
        for text, piece in self.known.items():
            for k in range(1, len(text)):
                if text[:k] in self.known and text[k:] in self.known:
                    pairs[self.known[text[:k]] * self.n + self.known[text[k:]]] = piece
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_pieces = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)

    @cached_property
    def pairs(self) -> dict[int, int]:
        return dict(zip(self.pair_keys.tolist(), self.pair_pieces.tolist()))

    def _made(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces that pairs make, and their ranks."""
        keys = left.astype(np.int64) * self.n + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        piece = self.pair_pieces[at]
        return piece, np.where(self.pair_keys[at] == keys, self.rank[piece], NEVER)

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words behind each other, and how many each has. Words hold blanks as ``▁``."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols = self.of_char[codes]
        if (strange := codes[symbols < 0]).size:  # characters without a piece stand as their bytes
            size = np.ones(len(codes), np.int64)
            size[symbols < 0] += (strange > 0x7F).astype(np.int64) + (strange > 0x7FF) + (strange > 0xFFFF)
            symbols, word = np.repeat(symbols, size), np.repeat(word, size)
            symbols[symbols < 0] = self.of_byte[np.frombuffer(strange.tobytes().decode("utf-32-le").encode(), np.uint8)]

        piece, rank = np.zeros_like(symbols), np.full(len(symbols), NEVER, np.int32)
        piece[:-1], rank[:-1] = self._made(symbols[:-1], symbols[1:])
        rank[:-1][word[1:] != word[:-1]] = NEVER
        done_words, done_symbols = [word[:0]], [symbols[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(rank, starts)
            least = np.repeat(best, sizes)
            # Neighbouring hits share a symbol: of each run of them, the first, third, ... are merged.
            hit = (rank == least) & (rank < NEVER)
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            slow = (sizes > LONG_WORD) & (best < NEVER)
            several = np.flatnonzero(hit & np.repeat(np.add.reduceat(hit, starts, dtype=np.int32) > 1, sizes))
            slow[np.searchsorted(starts, several[self._cut_in(several, symbols, word, piece, hit) <= least[several]], "right") - 1] = True
            for i in np.flatnonzero(slow):
                merged = self._merge_in_turn(symbols[starts[i] : starts[i] + sizes[i]].tolist())
                done_symbols.append(np.array(merged, np.int32))
                done_words.append(np.full(len(merged), word[starts[i]]))
            over = least == NEVER
            done_words.append(word[over])
            done_symbols.append(symbols[over])

            stays = ~(over | np.repeat(slow, sizes))
            hit &= stays
            symbols[hit] = piece[hit]
            stays[1:] &= ~hit[:-1]
            symbols, word, piece, rank, hit = (x[stays] for x in (symbols, word, piece, rank, hit))
            changed = np.flatnonzero(hit | np.append(hit[1:], False))
            last = changed == len(symbols) - 1
            after = np.where(last, changed, changed + 1)
            piece[changed], found = self._made(symbols[changed], symbols[after])
            rank[changed] = np.where(last | (word[after] != word[changed]), NEVER, found)
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(word, minlength=len(words))

    def _cut_in(self, at: np.ndarray, symbols: np.ndarray, word: np.ndarray, piece: np.ndarray, hit: np.ndarray) -> np.ndarray:
        """The best rank of the pairs that a merge at ``at`` makes with the symbols beside it.

        Where it is as good as that of the merge itself, the new pair would have
        its turn before the word's further merges, so these can't be done at once.
        """
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = np.where(hit[np.maximum(at - 2, 0)] & (at > 1), piece[np.maximum(at - 2, 0)], symbols[before])
        ranks = [self._made(left, piece[at])[1], self._made(piece[at], symbols[after])[1]]
        there = [(word[before] == word[at]) & (at > 0), (word[after] == word[at]) & (after == at + 2)]
        return np.minimum(*(np.where(t, r, NEVER) for t, r in zip(there, ranks)))

    def _merge_in_turn(self, symbols: list[int]) -> list[int]:
        """One merge after the other: the best pair first, of equal ones the leftmost."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < n and (piece := self.pairs.get(key := symbols[i] * self.n + symbols[after[i]])) is not None:
                heapq.heappush(waiting, (int(self.rank[piece]), i, key))

        for i in range(n):
            offer(i)
        while waiting:
            _, i, key = heapq.heappop(waiting)
            if symbols[i] < 0 or after[i] >= n or symbols[i] * self.n + symbols[after[i]] != key:
                continue  # one of the two has been merged since
            gone = after[i]
            symbols[i], symbols[gone], after[i] = self.pairs[key], -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [s for s in symbols if s >= 0]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, with those for begin and end. Null counts as empty."""
        if not texts:
            return []
        spaced = pa.array([_one_blank_each(t) if t else None for t in texts], pa.large_string())
        ids, ends = encode_by_word(spaced, lambda words: self.merge_words([BLANK + w for w in words]))
        both = np.insert(ids, np.stack([ends[:-1], ends[1:]], 1).ravel(), [self.begin, self.end] * len(texts))
        return np.split(both, ends[1:-1] + 2 * np.arange(1, len(texts)))

    def decode(self, lists: list[np.ndarray]) -> list[str]:
        """The text of each list of ids; those for begin and end stand for nothing."""
        ids = np.concatenate([*lists, np.zeros(0, np.int32)])
        shown = ~self.control[ids]
        ends = np.append(0, np.cumsum(shown))[np.append(0, np.cumsum([len(x) for x in lists]))]
        ids = ids[shown]
        parts = self.text_of.take(pa.array(ids)).cast(pa.large_binary())
        data, at = parts.buffers()[2], np.frombuffer(parts.buffers()[1], np.int64)[ends]
        data = data.to_pybytes() if data else b""
        texts = []
        for i, (start, end) in enumerate(zip(at.tolist(), at[1:].tolist())):
            # The blank before the text was added when it was encoded.
            start += bool(end > start and self.starts_blank[ids[ends[i]]])
            try:
                texts.append(data[start:end].decode())
            except UnicodeDecodeError:  # ids that were not made from a text
                texts.append(self.library.decode(lists[i].tolist()))
        return texts


def _one_blank_each(text: str) -> str:
    """``text`` with one blank between words; further blanks belong to the next word as ``▁``."""
    if BLANK in text:
        text = text.replace(BLANK, " ")
    if "  " in text or text[0] == " ":
        text = re.sub("  +", lambda run: " " + BLANK * (len(run[0]) - 1), " " + text)[1:]
    return text


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at ``path``, read once by every Python worker."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` as little-endian 32-bit numbers in the column ``ids``.

    ``model`` is the path of a model file that every executor can read. Every
    text is encoded whole and starts and ends with the ids for begin and end; a
    null or empty text has these two only. Rows are never joined or moved, so
    repeated rows and ids need no care. A column named ``ids`` is replaced.
    """

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        groups = text_slices(texts, texts, GROUP_BYTES)
        return pa.array([ids.tobytes() for group in groups for ids in load_model(model).encode(group.to_pylist())], pa.binary())

    return docs.withColumn(ids, encode(F.col(text)))


def decode_ids(docs: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids stand for in the column ``text``.

    Null ids give an empty text. Encoding and decoding a text gives it back,
    but for ``▁``, which becomes a blank. A column named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array(load_model(model).decode([np.frombuffer(x.as_py() or b"", "<i4") for x in lists]), pa.string())

    return docs.withColumn(text, decode(F.col(ids)))
