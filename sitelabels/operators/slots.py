"""Slot numbering, slot counts and the long -> wide slot pivot.

The pivot collects each label row's cells (one per slot, a handful per
sample) with a hash aggregate, then places them into an array of exactly K
slots. The group is one sample (or one location, date and depth), so a
collected list is bounded by the analytes of one label row, never by the
data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_FIELDS = ("chem", "result_label", "result_value", "screening_level", "detect_flag", "exceed_flag")
SLOT_TYPE = (
    "array<struct<chem:string,result_label:string,result_value:string,"
    "screening_level:string,detect_flag:string,exceed_flag:string>>"
)


def number_slots(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str], out: str = "slot") -> DataFrame:
    """``row_number`` from 1 within ``partition`` in ``order`` (NULLs first)."""
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order])
    return df.withColumn(out, F.row_number().over(w).cast("int"))


def distinct_names(rows: DataFrame, partition: Sequence[str], analytes: DataFrame, name: str = "chemical_name") -> DataFrame:
    """The distinct lower-case analyte names of each ``partition``; ``analytes`` has every name that ``rows`` may have.

    Each name is one bit of a number, 64 of them to a row, so a task keeps a few
    rows for each partition that it meets and not one for each name there.
    """
    every = analytes.agg(F.sort_array(F.collect_set(F.struct(F.lower(name).alias("name")))).alias("_names"))
    at, bit = F.col("_at"), F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_at") % 64)
    numbered = every.select(F.posexplode("_names").alias("_at", "_name")).select(
        F.col("_name.name").alias("_lname"), F.floor(at / 64).cast("int").alias("_block"), bit.alias("_bit")
    )
    found = (
        rows.select(*partition, F.lower(name).alias("_found"))
        .join(F.broadcast(numbered), F.col("_found").eqNullSafe(F.col("_lname")))
        .groupBy(*partition, "_block").agg(F.bit_or("_bit").alias("_bits"))
    )
    blocks = numbered.groupBy("_block").agg(F.collect_list(F.struct("_bit", "_lname")).alias("_names"))
    present = F.filter("_names", lambda n: F.col("_bits").bitwiseAND(n["_bit"]) != 0)
    return found.join(F.broadcast(blocks), "_block").select(*partition, F.explode(present["_lname"]).alias(name))


def rank_depth_slots(
    df: DataFrame, partition: Sequence[str], name: str = "chemical_name", out: str = "slot", names: DataFrame | None = None
) -> DataFrame:
    """Dense rank of the lower-case analyte name within ``partition``.

    The ranking runs over the distinct names of each partition (at most the
    number of analytes), then joins back, so a location with very many
    results never lands in one task. ``names`` may give the same names from
    an earlier step of ``df``, which spares the later steps a second run. If
    they are ``df`` itself, its rows are few and are ranked as they are.
    """
    if names is df:
        by_name = Window.partitionBy(*partition).orderBy(F.lower(F.col(name)).asc_nulls_first())
        return df.withColumn(out, F.dense_rank().over(by_name).cast("int"))
    names = (df if names is None else names).select(*partition, F.lower(F.col(name)).alias("_lname")).distinct()
    w = Window.partitionBy(*partition).orderBy(F.col("_lname").asc_nulls_first())
    ranked = names.withColumn(out, F.dense_rank().over(w).cast("int"))
    keyed = df.withColumn("_lname", F.lower(F.col(name)))
    cond = [keyed[c].eqNullSafe(ranked[c]) for c in partition] + [keyed["_lname"].eqNullSafe(ranked["_lname"])]
    joined = keyed.join(ranked, cond, "left")
    for c in partition:
        joined = joined.drop(ranked[c])
    return joined.drop(ranked["_lname"]).drop("_lname")


def slot_count(
    long: DataFrame, group_keys: Sequence[str], scope: Sequence[str] = ("facility_id",), name: str = "chemical_name"
) -> DataFrame:
    """Per scope, the largest count of non-NULL names in one label group; at least 1."""
    per_group = long.groupBy(*group_keys).agg(F.count(F.col(name)).alias("_n"))
    return per_group.groupBy(*scope).agg(F.greatest(F.max("_n"), F.lit(1)).cast("int").alias("k"))


def widest(k_per_scope: DataFrame) -> int:
    """The table width over all scopes (one small action)."""
    row = k_per_scope.agg(F.max("k")).first()
    return max(int(row[0] or 1), 1)


def guard_slots(df: DataFrame, k: int, slot: str = "slot") -> DataFrame:
    """Fail the job when a slot exceeds a caller-fixed slot count."""
    over = F.col(slot) > F.lit(k)
    message = F.concat(F.lit(f"slot above max_slots={k}: "), F.col(slot).cast("string"))
    return df.withColumn(slot, F.when(over, F.raise_error(message).cast("int")).otherwise(F.col(slot)))


LAYOUT_FIELDS = ("_pad_name", "_pad_label", "_bold")


def _cell(columns: Sequence[str]) -> Column:
    fields = [F.col(f).alias(f) for f in CELL_FIELDS]
    fields += [(F.col(f) if f in columns else F.lit(False)).alias(f) for f in LAYOUT_FIELDS]
    return F.struct(*fields)


def collect_cells(
    long: DataFrame,
    keys: Sequence[str],
    slot: str = "slot",
    placeholder: str | None = None,
    weight: Column | None = None,
) -> DataFrame:
    """One row per label row: its cells, row count, highest slot, slot weight and text widths.

    ``long`` carries the six text columns of :data:`CELL_FIELDS`, and may
    carry layout flags (``_pad_name``, ``_pad_label``, ``_bold``) and the
    lengths that count towards its location's padding (``_len_name``,
    ``_len_label``). Rows flagged by the ``placeholder`` column contribute a
    cell for every slot. ``_w`` sums ``weight`` (1 per row by default), the
    row's share of K. A hash aggregate; a label row holds the analytes of
    one sample, so a collected list stays small whatever the data volume.
    """
    is_ph = F.col(placeholder) if placeholder else F.lit(False)
    w = weight if weight is not None else F.lit(1)
    cell = _cell(long.columns)
    lengths = [
        F.max(F.col(c)).cast("int").alias(c) if c in long.columns else F.lit(None).cast("int").alias(c)
        for c in ("_len_name", "_len_label")
    ]
    return long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.collect_list(F.when(~is_ph, F.struct(F.col(slot).alias("slot"), cell.alias("cell")))).alias("_cells"),
        F.max(F.when(is_ph, cell)).alias("_ph"),
        F.max(F.when(~is_ph, F.col(slot))).alias("_top"),
        F.sum(w).cast("long").alias("_w"),
        *lengths,
    )


def attach_widths(grouped: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Attach each location's longest name and label (``_name_width``, ``_label_width``).

    Computed from the collected label rows, one small row per location, and
    joined back to them; the long rows are never shuffled by location.
    Label rows without a location get no widths and stay unpadded.
    """
    keys = [*scope, "facility_id", "sys_loc_code"]
    widths = (
        grouped.filter(F.col("sys_loc_code").isNotNull())
        .groupBy(*keys)
        .agg(F.max("_len_name").alias("_name_width"), F.max("_len_label").alias("_label_width"))
    )
    return grouped.join(widths, keys, "left")


def _laid_out(c: Column, name_extra: int) -> Column:
    """A cell's output fields: padding to its location's widths, then bold tags."""

    def padded(text: Column, flag: Column, width: str, extra: int) -> Column:
        trimmed = F.rtrim(text)
        target = F.greatest(F.col(width) + F.lit(extra), F.length(trimmed))
        return F.when(flag & F.col(width).isNotNull() & text.isNotNull(), F.rpad(trimmed, target, " ")).otherwise(text)

    has_widths = "_name_width"
    chem = padded(c["chem"], c["_pad_name"], has_widths, name_extra)
    label = padded(c["result_label"], c["_pad_label"], "_label_width", 0)
    label = F.when(c["_bold"], F.concat(F.lit("<bol>"), label, F.lit("</bol>"))).otherwise(label)
    return F.struct(
        chem.alias("chem"), label.alias("result_label"),
        *[c[f].alias(f) for f in ("result_value", "screening_level", "detect_flag", "exceed_flag")],
    )


def place_cells(grouped: DataFrame, keys: Sequence[str], k: int | Column, name_extra: int = 3) -> DataFrame:
    """Place each label row's cells into an array of exactly ``k`` slots.

    Slot i takes the row's cell with slot i; a missing slot is six ``''``
    and a slot above ``k`` is not shown. Names and labels flagged for
    padding are right-padded to the location's widths (names plus
    ``name_extra``) and bold tags wrap the padded label. A NULL field of a
    filled slot becomes ``''`` when the label row has other rows and stays
    NULL when its row is alone. A placeholder cell fills every slot.
    """
    # K is projected as its own column first: it may be a scalar subquery,
    # which cannot sit inside the higher-order function below.
    grouped = grouped.withColumn("_k", (F.lit(k) if isinstance(k, int) else k).cast("int"))
    for c in ("_name_width", "_label_width"):
        if c not in grouped.columns:
            grouped = grouped.withColumn(c, F.lit(None).cast("int"))
    empty = F.struct(*[F.lit("").alias(f) for f in CELL_FIELDS])

    # Three array passes, each binding its element to a lambda variable so
    # the lookup and the layout run once per slot: find slot i's cell, lay
    # it out, then apply the empty-slot and NULL rules.
    found = F.transform(
        F.sequence(F.lit(1), F.col("_k")),
        lambda i: F.get(F.col("_cells"), F.array_position(F.col("_slots"), i).cast("int") - 1)["cell"],
    )
    staged = grouped.withColumn("_slots", F.col("_cells.slot")).withColumns(
        {"_found": found, "_ph_cell": F.when(F.col("_ph").isNotNull(), _laid_out(F.col("_ph"), name_extra))}
    )
    staged = staged.withColumn(
        "_laid", F.transform("_found", lambda c: F.when(c.isNotNull(), _laid_out(c, name_extra)))
    )

    def fill(c: Column) -> Column:
        kept = F.struct(
            *[F.when(F.col("_n") > 1, F.coalesce(c[f], F.lit(""))).otherwise(c[f]).alias(f) for f in CELL_FIELDS]
        )
        return F.when(F.col("_ph_cell").isNotNull(), F.col("_ph_cell")).when(c.isNull(), empty).otherwise(kept)

    slots = F.transform("_laid", fill)
    return staged.select(*keys, slots.cast(SLOT_TYPE).alias("slots"))


def count_width(
    grouped: DataFrame, count_keys: Sequence[str], scope: Sequence[str] = (), show_all: bool = True
) -> DataFrame:
    """K per scope from collected label rows: the largest summed weight of one count group, at least 1.

    With ``show_all`` K also reaches the highest slot, so that none is lost.
    """
    per_group = grouped.groupBy(*count_keys).agg(F.sum("_w").alias("_c"), F.max("_top").alias("_t"))
    needs = [F.max("_c"), F.lit(1), *([F.max("_t")] if show_all else [])]
    return per_group.groupBy(*scope).agg(F.greatest(*needs).cast("int").alias("k"))


def top_width(grouped: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """K per scope from collected label rows: the highest slot, at least 1."""
    return grouped.groupBy(*scope).agg(F.greatest(F.max("_top"), F.lit(1)).cast("int").alias("k"))


def slot_column_names(i: int, legacy: bool = False) -> dict[str, str]:
    """Output column names of slot ``i``; the old layout has a space in two of them."""
    sep = "_ " if legacy else "_"
    return {
        "chem": f"Chem_{i}",
        "result_label": f"Result_Label_{i}",
        "result_value": f"Result_Value{sep}{i}",
        "screening_level": f"Screening_Level{sep}{i}",
        "detect_flag": f"Detect_Flag_{i}",
        "exceed_flag": f"Exceed_Flag_{i}",
    }


def flatten_slots(wide: DataFrame, header: Sequence[Column | str], k: int, legacy: bool = False) -> DataFrame:
    """Spread the ``slots`` array into six named string columns per slot."""
    cols = list(header)
    for i in range(1, k + 1):
        names = slot_column_names(i, legacy)
        cols += [F.col("slots")[i - 1][f].alias(names[f]) for f in CELL_FIELDS]
    return wide.select(*cols)


def unpivot_slots(wide: DataFrame, header: Sequence[str]) -> DataFrame:
    """One row per filled slot (chem neither ``''`` nor NULL), with ``slot`` = position."""
    exploded = wide.select(*header, F.posexplode("slots").alias("_pos", "_cell"))
    kept = exploded.filter(F.col("_cell.chem").isNotNull() & (F.col("_cell.chem") != F.lit("")))
    return kept.select(
        *header, (F.col("_pos") + 1).cast("int").alias("slot"), *[F.col(f"_cell.{f}").alias(f) for f in CELL_FIELDS]
    )
