"""Putting records into shards through a fixed number of virtual slots.

A record's slot is a hash of its id and never changes. Which shard owns a slot
is said by a small stored map, and only that map is edited to even out the
shards or to add one: whole slots move, everything else stays. Each edit is
stored as a new version; earlier versions stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelabels.llm.frames import free_names, text_or_empty
from sitelabels.sources.sinks import complete_runs, publish

SLOTS = 4096

MAP_SCHEMA = "slot int, shard int, slot_bytes long, slot_rows long, first_row long"


def record_bytes(text: str) -> Column:
    """Bytes of a text in UTF-8 (null: none) and one for its end."""
    return (F.octet_length(text_or_empty(text)) + 1).cast("long")


def slot_of(doc_id: str, slots: int) -> Column:
    """The record's slot; records without an id share one."""
    return F.pmod(F.xxhash64(F.col(doc_id)), F.lit(slots)).cast("int")


def slot_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Bytes and rows of every slot, including the empty ones."""
    used = docs.groupBy(slot_of(doc_id, slots).alias("slot")).agg(
        F.sum(record_bytes(text)).alias("slot_bytes"), F.count("*").alias("slot_rows")
    )
    every = docs.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    return every.join(used, "slot", "left").fillna(0, ["slot_bytes", "slot_rows"])


def edit_slot_map(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.01) -> DataFrame:
    """A map of slots to ``shards`` shards with nearly equal bytes.

    Slots are taken by falling size. Each stays with its owner in ``current``
    as long as that shard keeps within ``slack`` of the mean; any other slot
    goes to the shard with the fewest bytes so far. The fold runs over one row
    per slot, a fixed number, and carries one total per shard.
    """
    if current is None:
        known = sizes.withColumn("owner", F.lit(None).cast("int"))
    else:
        known = sizes.join(current.select("slot", F.col("shard").alias("owner")), "slot", "left")
    listed = known.agg(
        F.sort_array(F.collect_list(F.struct((-F.col("slot_bytes")).alias("order"), "slot", "slot_bytes", "slot_rows", "owner"))).alias("sized"),
        (F.sum("slot_bytes") / shards * (1 + slack)).alias("ceiling"),
    )

    def place(state: Column, slot: Column) -> Column:
        load, size, owner = state["load"], slot["slot_bytes"], slot["owner"]
        fits = owner.isNotNull() & (owner < shards) & (F.get(load, owner) + size <= F.col("ceiling"))
        lightest = (F.array_position(load, F.array_min(load)) - 1).cast("int")
        # A one-element array names the chosen shard, so that it is worked out once.
        return F.get(
            F.transform(
                F.array(F.when(fits, owner).otherwise(lightest)),
                lambda to: F.struct(
                    F.transform(load, lambda x, i: F.when(i == to, x + size).otherwise(x)).alias("load"),
                    F.concat(state["owners"], F.array(to)).alias("owners"),
                ),
            ),
            F.lit(0),
        )

    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("load"), F.array().cast("array<int>").alias("owners")
    )
    owners = F.aggregate("sized", start, place, lambda state: state["owners"])
    ahead = Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        listed.select(F.explode(F.arrays_zip("sized", owners.alias("shard"))).alias("x"))
        .select("x.sized.slot", "x.shard", "x.sized.slot_bytes", "x.sized.slot_rows")
        .withColumn("first_row", F.coalesce(F.sum("slot_rows").over(ahead), F.lit(0)))
    )


def store_slot_map(slot_map: DataFrame, folder: str) -> str:
    """Store a map as the newest version under ``folder``; returns the version."""
    return publish(slot_map.coalesce(1), folder)


def load_slot_map(spark: SparkSession, folder: str, version: str | None = None) -> DataFrame:
    """A stored version of the map, the newest unless ``version`` names another."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/run={version or complete_runs(spark, folder)[-1]}")


def assign_shards(
    docs: DataFrame, slot_map: DataFrame, doc_id: str = "doc_id", tie: str = "text", slots: int = SLOTS
) -> DataFrame:
    """``docs`` plus ``virtual_slot``, ``shard`` and ``position``, the row's place in its shard from 0.

    Rows are numbered inside their slot, after the rows of the shard's earlier
    slots, so no task holds a whole shard; ``tie`` orders rows that repeat an id. ``slot_map`` must come from the same
    rows. The map has one row per slot and is sent to every executor. Columns
    with these three names are replaced.
    """
    docs = docs.drop("virtual_slot", "shard", "position").withColumn("virtual_slot", slot_of(doc_id, slots))
    first, = free_names(docs, "first_row")
    owners = slot_map.select(F.col("slot").alias("virtual_slot"), "shard", F.col("first_row").alias(first))
    rank = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(doc_id, tie))
    return (
        docs.withColumn("position", rank)
        .join(F.broadcast(owners), "virtual_slot")
        .withColumn("position", F.col("position") + F.col(first) - 1)
        .drop(first)
    )
