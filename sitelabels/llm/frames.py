"""Small helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.sources.sinks import checkpoint_dir, new_run_id

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"

#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def settled(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder: computed once, and safe from lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` as a new Parquet table in the shared checkpoint folder: like :func:`settled`, for large tables."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{new_run_id()}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` does not use yet (compared without case)."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        free.append(name)
    return free


def text_slices[T: (pa.Array, pa.RecordBatch)](data: T, texts: pa.Array, size: int) -> Iterator[T]:
    """``data`` in slices whose ``texts`` have about ``size`` bytes; a longer text has a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield data.slice(start, end - start)


def encode_by_word(
    texts: pa.LargeStringArray, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts behind each other, and where each text ends, after a leading 0.

    Texts are split at every blank. ``encode`` gets each different word once and
    returns the 32-bit ids of all words behind each other, and how many each has.
    """
    words = pc.split_pattern(texts, " ")
    flat = pc.list_flatten(words).dictionary_encode()
    ids, sizes = encode(flat.dictionary.to_pylist())
    buffers = [None, pa.py_buffer(4 * np.append(0, np.cumsum(sizes))), pa.py_buffer(ids)]
    coded = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).take(flat.indices)
    ends = np.frombuffer(coded.buffers()[1], np.int64)[: len(coded) + 1] // 4
    ends = ends[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(words), 0).to_numpy()))]
    return np.frombuffer(coded.buffers()[2] or b"", ids.dtype)[: ends[-1]], ends


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
