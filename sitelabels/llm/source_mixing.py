"""Mixing sources to target weights by repeating documents.

The sizes of all documents are summed per source, each source gets a target,
and target / size is the source's repetition rate. A document is emitted
floor(rate) times, plus once more with a probability equal to the fraction;
the draw is a hash of a seed and the document's id, so reruns agree.

In a source of few or very uneven documents one draw may end far from the
target. So the outcome of ``SEEDS`` seeds is summed for every source, and each
source uses the seed that brings it nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.llm.frames import WORD, free_names, settled, text_or_empty

#: Up to this many sources their rates are sent to every executor; beyond it, documents are joined by source.
BROADCAST_SOURCES = 100_000

#: So many seeds are tried for each source.
SEEDS = 32


def word_count(text: str) -> Column:
    """Number of words of a text; null has none."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Targets of sources: (source, source_size) plus ``target``.

    Sources take ``weights`` in turn, by code point with null last. Together
    they get ``share`` times all sizes in proportion to the weights, but none
    more than ``most`` times its own size; what is cut off goes to the others
    by weight, until none is above. That ends where every source has the
    smaller of its bound and weight times one common level. Sources sorted by
    bound / weight reach their bounds in that order, so prefix sums give the
    level. There is one row per source here, not per document.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    ring = F.array(*map(F.lit, map(float, weights)))
    everything = Window.partitionBy()
    before = Window.orderBy("reach", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = before.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("bound").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", F.element_at(ring, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
        .withColumn("bound", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("reach", F.col("bound") / F.col("weight"))
        .withColumn("level", level)
        # The level is final at the first source that does not reach its bound; further on it only falls.
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("reach"), F.col("level"))).over(everything))
        .withColumn("target", F.least("bound", F.coalesce(F.col("level") * F.col("weight"), F.col("bound"))))
        .select("source", "source_size", "target")
    )


def _draw(seed: Column, doc_id: str) -> Column:
    """The top 53 bits of a hash, as a number from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(seed.cast("int"), F.col(doc_id)), 11) * F.lit(2.0**-53)


def _few(sources: DataFrame) -> DataFrame:
    """``sources``, to be sent to every executor if they are few enough."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def _with_seeds(rates: DataFrame, sized: DataFrame, first_seed: int) -> DataFrame:
    """``rates`` plus ``seed``, the one whose draws add the words nearest to what the whole copies leave open."""
    seeds = range(first_seed, first_seed + SEEDS)
    part = F.col("rate") - F.floor("rate")
    own = _few(rates.select(F.col("source").alias("own"), part.alias("part")))
    drawn = sized.join(own, F.col("source").eqNullSafe(F.col("own"))).groupBy("own").agg(
        F.array(*(F.sum(F.when(_draw(F.lit(s), "doc") < F.col("part"), F.col("size")).otherwise(0)) for s in seeds)).alias("drawn")
    )
    off = F.transform("drawn", lambda words, i: F.struct(F.abs(words - part * F.col("source_size")), (i + first_seed).alias("seed")))
    return rates.join(drawn, F.col("source").eqNullSafe(F.col("own"))).select(*rates.columns, F.array_min(off)["seed"].alias("seed"))


def plan_copies(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 17,
) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes a row.

    Null is a source of its own. A source without words has the target 0 and
    is not taken. Rows that repeat an id share its draw. Columns with these
    four names are replaced. ``seed`` is the first of the seeds that are tried.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(text))
    # Stored, so that the words are not counted again for the draws.
    sized = settled(docs.select(F.col(doc_id).alias("doc"), F.col(source).alias("source"), "size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = settled(source_targets(sizes, weights, share, most).withColumn("rate", rate))
    own, own_rate, own_seed = free_names(docs, "target_source", "target_rate", "target_seed")
    rates = _few(settled(_with_seeds(rates, sized, seed)).withColumnsRenamed({"source": own, "rate": own_rate, "seed": own_seed}))
    whole = F.floor(own_rate)
    return (
        docs.join(rates, F.col(source).eqNullSafe(F.col(own)), "left")
        .withColumn("copies", whole + (_draw(F.col(own_seed), doc_id) < F.col(own_rate) - whole).cast("long"))
        .drop(own, own_rate, own_seed)
    )


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **settings) -> DataFrame:
    """The mix: every row of ``docs`` as often as :func:`plan_copies` says, with the columns of ``docs``."""
    rows = docs.select(F.struct("*").alias("row"))
    planned = plan_copies(rows, doc_id=f"row.{doc_id}", source=f"row.{source}", text=f"row.{text}", **settings)
    copies = F.when(F.col("copies") > 0, F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return planned.select("row", F.explode(copies)).select("row.*")
