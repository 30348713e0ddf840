"""Quality rules: statistics of a text, and an isolation forest that finds unusual combinations of them.

Each tree of the forest splits sound documents by random statistics at random
values. A few hundred documents say where a tree branches, and all labelled
ones how many end in each of its leaves. A document that such splits soon set apart has a
short path and is unusual. How short is too short is set on all labelled rows
that the trees did not count.

Values are drawn from the whole range that a branch still covers, not only from
that of its sample: sound documents often agree in a statistic, such as having
no symbols, and a document that differs there should leave them early.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.llm.frames import free_names, stored

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_signs"]

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = b"!\"'()+,-./:;=?@[\\]^_`{}~"

#: The forest has so many trees, each grown from so many rows.
TREES, TREE_ROWS = 200, 256

#: Path lengths are told apart to this many decimals, so that a table of all their values stays small.
PATH_DECIMALS = 3


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The ``STATISTICS`` of a whole text; null has none of anything.

    Words are runs without ASCII white space, and ``word_chars`` their code
    points. ``n_dup_lines`` counts lines with a word that equal an earlier
    line; ``n_repeat_words`` the words in three-word windows that occur twice
    or more. Capitals and signs are those of ASCII.
    """
    text = text or ""
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(counts := Counter(windows)) < len(windows):
        end = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    return (
        len(words), len(text) - sum(map(text.count, " \t\n\x0b\f\r")), sum(map(text.count, SYMBOLS)),
        len(lines), len(lines) - len(set(lines)), repeated,
        len(data) - len(data.translate(None, _CAPITALS)), len(data) - len(data.translate(None, _SIGNS)),
    )


def features(rows: np.ndarray) -> np.ndarray:
    """Shares that do not depend on a text's length, from columns in the order of ``STATISTICS``."""
    words, chars, symbols, lines, dup, repeat, capitals, signs = rows.T.astype(float)
    # A few more in the divisor keep one line or word of a short text from weighing much.
    shares = symbols / (words + 5), dup / (lines + 5), repeat / (words + 20), capitals / (chars + 20), signs / (words + 5)
    return np.column_stack([np.minimum(chars / (words + 1), 20) / 20, *(np.minimum(x, 1) for x in shares)])


def _mean_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


@dataclass
class IsolationForest:
    """Trees as arrays: each node's feature (-1: leaf), cut, first child, depth and path length."""

    trees: list[tuple[np.ndarray, ...]]

    @classmethod
    def fit(
        cls, rows: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, depth: int = 16, seed: int = 5
    ) -> IsolationForest:
        """``rows`` hold numbers from 0 to 1, in random order. Trees have rows of their own if there are enough."""
        rng, grown = np.random.default_rng(seed), []
        for tree in range(trees):
            nodes: list[list[float]] = [[-1, 0, 0, 0, 0]]
            own = len(rows) >= trees * sample
            some = rows[tree * sample : (tree + 1) * sample] if own else rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
            todo = [(0, some, 0, np.zeros(rows.shape[1]), np.ones(rows.shape[1]))]
            while todo:
                at, some, level, low, high = todo.pop()
                nodes[at][3:] = level, level + _mean_path(len(some))
                if len(some) < 2 or level >= depth:
                    continue
                feature = rng.integers(rows.shape[1])
                cut = rng.uniform(low[feature], high[feature])
                nodes[at][:3] = feature, cut, len(nodes)
                below, top, bottom = some[:, feature] <= cut, high.copy(), low.copy()
                top[feature] = bottom[feature] = cut
                todo += [(len(nodes), some[below], level + 1, low, top), (len(nodes) + 1, some[~below], level + 1, bottom, high)]
                nodes += [[-1, 0, 0, 0, 0], [-1, 0, 0, 0, 0]]
            feature, cut, child, depths, path = np.array(nodes).T
            grown.append((feature.astype(int), cut, child.astype(int), depths, path))
        return cls(grown)

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each tree, the leaf that each row ends in."""
        every = np.arange(len(rows))
        for feature, cut, child, *_ in self.trees:
            at = np.zeros(len(rows), int)
            while (inner := feature[at] >= 0).any():
                at = np.where(inner, child[at] + (rows[every, feature[at]] > cut[at]), at)
            yield at

    def paths(self, rows: np.ndarray) -> np.ndarray:
        """Mean path length of each row; unusual rows have short ones."""
        total = np.zeros(len(rows))
        for (*_, path), at in zip(self.trees, self.leaves(rows)):
            total += path[at]
        return np.round(total / len(self.trees), PATH_DECIMALS)

    def count(self, rows: DataFrame) -> IsolationForest:
        """The same trees, with leaves as full as all ``rows`` (columns ``STATISTICS``) make them."""

        def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sizes = [np.zeros(len(tree[0]), int) for tree in self.trees]
            for batch in batches:
                for size, at in zip(sizes, self.leaves(features(batch.to_numpy(float)))):
                    size += np.bincount(at, minlength=len(size))
            for tree, size in enumerate(sizes):
                leaf, = size.nonzero()
                yield pd.DataFrame({"tree": tree, "leaf": leaf, "n": size[leaf]})

        found = rows.select(*STATISTICS).mapInPandas(ends, "tree long, leaf long, n long").groupBy("tree", "leaf").agg(F.sum("n").alias("n"))
        counts, trees = dict(list(found.toPandas().groupby("tree"))), []
        for tree, (feature, cut, child, depths, _) in enumerate(self.trees):
            size = np.zeros(len(feature))
            size[counts[tree].leaf] = counts[tree].n
            shares = np.round(size * min(TREE_ROWS, size.sum()) / size.sum()).astype(int)
            trees.append((feature, cut, child, depths, depths + np.array([_mean_path(n) for n in shares])))
        return IsolationForest(trees)


def calibrate(cuts: np.ndarray, sound: np.ndarray, other: np.ndarray, keep: float = 0.99) -> float:
    """The shortest path that is kept: best at telling sound rows from others, and keeping ``keep`` of the sound ones.

    ``cuts`` are the different path lengths, ascending, with how many sound and other rows have each.
    """
    if not sound.sum() or not other.sum():
        return float(-np.inf)
    kept_sound = 1 - (np.cumsum(sound) - sound) / sound.sum()
    kept_other = 1 - (np.cumsum(other) - other) / other.sum()
    best = int(np.argmax(np.where(kept_sound >= keep, kept_sound - kept_other, -1)))
    return float(cuts[max(best - 1, 0) : best + 1].mean())  # half-way to the longest path that is not kept


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``STATISTICS`` and ``base_failed``: under 50 words, or over half of them in repeated windows."""

    @F.pandas_udf(", ".join(f"{n} long" for n in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS)

    found, = free_names(docs, "measured")
    return (
        docs.withColumn(found, measure(F.col(text))).withColumns({n: F.col(f"{found}.{n}") for n in STATISTICS}).drop(found)
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """``docs`` plus the statistics, ``base_failed``, ``path_length`` and ``kept``.

    The forest counts half of all labelled documents, those with label 1,
    and the threshold is set on every document of the other half. Labels that
    are null are left out; without labels of both kinds only the base rules
    judge. Columns with the names of the new ones are replaced.
    """
    marked = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("marked_id")).agg(F.max(label).alias("mark"))
    texts = docs.select(F.col(doc_id).alias("own_id"), F.col(text).alias("own_text"))
    # Texts are measured where they lie, so only a few numbers of each document move to its label.
    measured = with_statistics(texts, "own_text").select("own_id", "base_failed", *STATISTICS)
    known = stored(
        measured.join(marked, F.col("own_id") == F.col("marked_id")).where(~F.col("base_failed"))
        .select("own_id", (F.col("mark") == 1).alias("sound"), *STATISTICS), "labelled-statistics"
    )
    half = F.pmod(F.xxhash64("own_id", F.lit("half")), F.lit(2))
    fitted = known.where((half == 0) & F.col("sound"))
    rows = fitted.orderBy(F.xxhash64("own_id", F.lit("tree")), "own_id").select(*STATISTICS).limit(TREES * TREE_ROWS).toPandas().to_numpy(float)
    judged = with_statistics(docs, text)
    if len(rows) < 2:
        return judged.withColumn("path_length", F.lit(None).cast("double")).withColumn("kept", ~F.col("base_failed"))
    forest = IsolationForest.fit(features(rows)).count(fitted)

    @F.pandas_udf("double")
    def path_length(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.paths(features(np.column_stack(columns))))

    paths = known.where(half == 1).select("sound", path_length(*STATISTICS).alias("path")).groupBy("path").agg(
        F.count_if("sound").alias("sound"), F.count_if(~F.col("sound")).alias("other")
    )
    least = calibrate(*paths.toPandas().sort_values("path").to_numpy(float).reshape(-1, 3).T)

    return judged.withColumn("path_length", path_length(*STATISTICS)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("path_length") >= least)
    )
