"""Text layout of the labels: per-location widths, padding, bold tags, order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.functions.text import bold, pad
from sitelabels.sources.sinks import checkpoint_dir


def location_widths(
    long: DataFrame, columns: dict[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    """Longest value of each column per location, ignoring trailing blanks.

    ``columns`` maps an output name to the measured column. An aggregate
    with map-side partial aggregation: one small row per location, however
    many results the location holds.
    """
    keys = [*scope, "facility_id", "sys_loc_code"]
    return (
        long.filter(F.col("sys_loc_code").isNotNull())
        .groupBy(*keys)
        .agg(*[F.max(F.length(F.rtrim(F.col(c)))).cast("int").alias(out) for out, c in columns.items()])
    )


def attach_location_widths(long: DataFrame, widths: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Join the per-location widths back to every row; NULL locations get NULL.

    The width table has one row per location; adaptive execution broadcasts
    it when small and otherwise uses a skew-aware shuffle join.
    """
    return long.join(widths, [*scope, "facility_id", "sys_loc_code"], "left")


def pad_labels(
    long: DataFrame,
    scope: Sequence[str] = (),
    name: str = "chemical_name",
    label: str | None = None,
    name_extra: int = 3,
) -> DataFrame:
    """Pad names to the location's longest name plus ``name_extra``; labels with no extra.

    Adds ``padded_name`` (and ``padded_label`` when ``label`` is given).
    """
    columns = {"_name_width": name}
    if label:
        columns["_label_width"] = label
    widths = location_widths(long, columns, scope)
    out = attach_location_widths(long, widths, scope).withColumn("padded_name", pad(name, "_name_width", name_extra))
    if label:
        out = out.withColumn("padded_label", pad(label, "_label_width", 0))
    return out.drop(*columns.keys())


def mark_exceedances(df: DataFrame, label: str = "padded_label", flag: str = "exceed_flag", out: str = "marked_label") -> DataFrame:
    """Wrap exceedances in bold tags after padding, so the spaces fall inside."""
    return df.withColumn(out, bold(label, flag))


def order_positions(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """1-based distinct, gap-free position of each row in a global sort.

    A range-partitioned sort, then positions as partition offset plus rank
    in the partition. The sorted rows are checkpointed to the cluster's
    checkpoint folder first, so the partition ids and in-partition order
    the offsets are computed from are fixed and survive lost executors.
    Only one row per partition (the partition sizes) is combined globally.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    tagged = (
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    # One row per partition: a size bounded by the partition count.
    positioned = tagged.join(F.broadcast(offsets), "_pid")
    return positioned.withColumn(out, F.col("_offset") + F.col("_local") + F.lit(1)).drop(
        "_pid", "_mid", "_local", "_offset"
    )
