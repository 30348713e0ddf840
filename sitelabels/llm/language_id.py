"""Language identification from averaged embeddings of hashed subwords.

A text's subwords are its letter sequences of three and four characters, with
word ends marked. Each is hashed to a row of an embedding table; the mean of
the rows goes through a linear softmax. Table and softmax are trained together
by stochastic gradient descent. Since all is linear up to the softmax, a
trained model is kept as one small table of class scores per subword.

Confidence is calibrated on rows that the training did not see: a temperature
makes the scores probabilities, and texts below a threshold are not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.frames import text_or_empty

BUCKETS = 1 << 15
DIMENSIONS = 16

#: Labelled documents used for training, and for calibration.
TRAINING_ROWS = 8_000
CALIBRATION_ROWS = 2_000

UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point its lower case if it is a letter, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of ``texts``, one text after the other, and how many each text has."""
    joined = "\0\0".join(["", *texts, ""])
    chars = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    text_of = np.repeat(np.arange(len(texts) + 2), np.array([2, *(len(t) + 2 for t in texts), 0]))[: len(chars)]
    a, b, c, d = chars[:-3], chars[1:-2], chars[2:-1], chars[3:]
    three = (a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))
    four = (three * np.uint32(31) + d) * np.uint32(0x27D4EB2F)
    # Only the ends of a subword may lie outside a word.
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    both = np.stack([(three * np.uint32(0x165667B1)) >> shift, four >> shift], axis=1)
    used = np.stack([b > 0, (b > 0) & (c > 0)], axis=1)
    owner = np.broadcast_to(text_of[1:-2, None], used.shape)
    return both[used], np.bincount(owner[used], minlength=len(texts) + 2)[1 : len(texts) + 1]


@dataclass
class LanguageModel:
    """Class scores per subword; ``threshold`` is the least accepted probability."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    @classmethod
    def train(
        cls, found: list[np.ndarray], shares: list[np.ndarray], labels: list[str],
        epochs: int = 6, batch: int = 32, rate: float = 2.0, least_steps: int = 600, seed: int = 3,
    ) -> LanguageModel:
        """A model of texts given by their different subwords and the share that each has of its text.

        Few texts are gone through more often, until ``least_steps`` batches are learnt.
        """
        rng, languages = np.random.default_rng(seed), sorted(set(labels))
        truth = np.searchsorted(languages, labels)
        table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
        bias = np.zeros(len(languages), np.float32)
        batches = max(1, len(found) // batch)
        epochs = max(epochs, -(-least_steps // batches))
        steps, step = epochs * batches, 0
        for _ in range(epochs):
            for some in np.array_split(rng.permutation(len(found)), batches):
                speed, step = rate * max(0.05, 1 - step / steps), step + 1
                mean = np.stack([shares[i] @ table[found[i]] for i in some])
                error = _softmax(mean @ weights + bias)
                error[np.arange(len(some)), truth[some]] -= 1
                back = speed * error @ weights.T
                weights -= speed * mean.T @ error / len(some)
                bias -= speed * error.mean(0)
                for i, change in zip(some, back):
                    table[found[i]] -= np.outer(shares[i], change)
        return cls(languages, table @ weights, bias)

    def logits(self, texts: list[str]) -> np.ndarray:
        """Class scores of whole texts, before the temperature."""
        found, sizes = subwords(texts)
        out = np.zeros((len(texts), len(self.languages)))
        if len(found):
            has = sizes > 0
            sums = np.add.reduceat(self.scores[found], np.r_[0, np.cumsum(sizes[has])[:-1]], axis=0, dtype=np.float64)
            out[has] = sums / sizes[has][:, None]
        return out + self.bias

    def calibrate(self, logits: np.ndarray, labels: list[str], precision: float = 0.99) -> None:
        """Set temperature and threshold so that accepted texts are right in ``precision`` of all cases."""
        truth = np.array([self.languages.index(x) if x in self.languages else -1 for x in labels])
        known = truth >= 0
        if not known.any():
            return
        loss = lambda t: -np.log(_softmax(logits[known] / t)[np.arange(known.sum()), truth[known]] + 1e-12).mean()
        self.temperature = float(min(np.geomspace(0.05, 20, 80), key=loss))
        chance = _softmax(logits / self.temperature)
        order = np.argsort(-chance.max(1))
        right = np.cumsum((chance.argmax(1) == truth)[order]) / np.arange(1, len(order) + 1)
        enough = np.flatnonzero(right >= precision)
        self.threshold = float(chance.max(1)[order[enough[-1]]]) if len(enough) else 1.0


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _sample(docs: DataFrame, label: str, doc_id: str, most: int, part: int) -> DataFrame:
    """About ``most`` labelled rows of one of two parts, as many of each language as there are."""
    mine = docs.where((F.pmod(F.xxhash64(doc_id, F.lit("part")), F.lit(5)) == 0) == bool(part))
    sizes = dict(mine.groupBy(label).count().collect())  # one row per language
    share = {k: min(1.0, most / len(sizes) / n) for k, n in sizes.items()}
    rate = F.element_at(F.create_map(*(F.lit(x) for item in share.items() for x in item)), F.col(label)) if share else F.lit(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("draw")), 11) * F.lit(2.0**-53)
    return mine.where(draw < rate)


def train_language_model(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "lang",
    training_rows: int = TRAINING_ROWS, calibration_rows: int = CALIBRATION_ROWS,
) -> LanguageModel | None:
    """A model of the languages in ``label``; None if no labelled text has a letter.

    Training sees the whole texts of about ``training_rows`` documents, each as
    its different subwords (``BUCKETS`` at most) and their shares; calibration sees
    about ``calibration_rows`` other documents.
    """

    @F.pandas_udf("found binary, shares binary")  # arrays would reach the driver as lists of Python numbers
    def count(texts: pd.Series) -> pd.DataFrame:
        counts = [np.unique(subwords([text])[0], return_counts=True) for text in texts]
        return pd.DataFrame({
            "found": [found.astype(np.int16).tobytes() for found, _ in counts],
            "shares": [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in counts],
        })

    docs = docs.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull() & has_letter(text))
    counted = _sample(docs, label, doc_id, training_rows, 0).select(F.col(label).alias("label"), count(F.col(text)).alias("subwords"))
    rows = counted.select("label", "subwords.*").toPandas()
    rows = rows[rows.found.map(len) > 0]
    if not len(rows):
        return None
    found, shares = ([np.frombuffer(x, kind) for x in rows[c]] for c, kind in (("found", np.int16), ("shares", np.float32)))
    model = LanguageModel.train(found, shares, list(rows.label))

    @F.pandas_udf("array<double>")
    def logits(texts: pd.Series) -> pd.Series:
        return pd.Series(list(model.logits(list(texts))))

    held = _sample(docs, label, doc_id, calibration_rows, 1).select(F.col(label).alias("label"), logits(F.col(text)).alias("logits")).toPandas()
    if len(held):
        model.calibrate(np.stack(held.logits), list(held.label))
    return model


def has_letter(text: str) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


def identify_language(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (its probability) and ``accepted``.

    Texts that are null or have no letter are ``und`` with the score 0, as is
    everything without a model. Columns with these names are replaced.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        chances = [
            _softmax(model.logits(list(texts.iloc[i : i + 64])) / model.temperature) for i in range(0, len(texts), 64)
        ]
        chance = np.concatenate(chances) if chances else np.zeros((0, len(model.languages)))
        return pd.DataFrame({"lang": np.array(model.languages, object)[chance.argmax(1)], "score": chance.max(1)})

    known = has_letter(text)
    guess = predict(text_or_empty(text))
    return docs.withColumns({
        "lang_pred": F.when(known, guess["lang"]).otherwise(UNKNOWN),
        "score": F.when(known, guess["score"]).otherwise(0.0),
        "accepted": known & (guess["score"] >= model.threshold),
    })
