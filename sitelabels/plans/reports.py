"""The four label reports as compositions of the operators.

Each report has a long table (one row per formatted result or
placeholder, numbered into slots) and a wide table (one label row per
sample, or per location, date and depth, with six text columns per slot).

* :func:`detects_report` -- detections per sample plus a ``No Detections``
  row for each all-non-detect normal sample.
* :func:`fraction_report` -- detections of one fraction, with area and
  location names, group aliases and ``All ND`` rows.
* :func:`detects_nds_report` -- detections and optionally non-detects, one
  row per sample and fraction; also returns the roster and long table.
* :func:`depth_report` -- every result, one row per location, date,
  sample type and depth interval, an analyte keeping its slot across dates.

Long tables are built lazily; the only value that reaches the driver is
the slot count K, which a caller can fix with ``spec.max_slots``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.functions.text import cut, depth_label, plain_decimal
from sitelabels.operators.placeholders import placeholder_status
from sitelabels.operators.slots import (
    attach_widths,
    collect_cells,
    count_width,
    distinct_names,
    flatten_slots,
    guard_slots,
    number_slots,
    place_cells,
    rank_depth_slots,
    top_width,
    widest,
)
from sitelabels.sources.sinks import checkpoint_dir, new_run_id
from sitelabels.operators.selection import fraction_kept
from sitelabels.plans.runs import Run, base_rows, detect_filter, spec_run, view_rows
from sitelabels.sources.tables import Tables
from sitelabels.spec import ReportSpec

SAMPLE_TYPES = ("N", "FD")


def type_label(c: str = "sample_type_code") -> Column:
    """``(dup)`` for a field duplicate, ``primary`` for anything else."""
    return F.when(F.col(c) == F.lit("FD"), F.lit("(dup)")).otherwise(F.lit("primary"))


def level_text(c: str = "action_level") -> Column:
    return F.coalesce(plain_decimal(c), F.lit("NL"))


# ---------------------------------------------------------------- detects (R1)

DETECTS_SLOT_KEYS = ("facility_id", "sys_sample_code", "sys_loc_code", "sample_type_code", "task_code")
DETECTS_SLOT_ORDER = (
    "_lname", "cas_rn", "fraction", "converted_result", "result_label", "x_coord", "y_coord", "converted_result_unit",
    "action_level", "action_level_unit", "test_id",
)


def sample_pass(rows: DataFrame, run: Run, flags: dict[str, Column]) -> DataFrame:
    """Shuffle candidate rows once by sample and mark sample-level facts.

    Each flag is true on every row of a sample ``(facility_id,
    sys_sample_code)`` when any of its rows meets the condition. The slot
    windows and label groupings that follow all key on the sample, so they
    reuse this one shuffle; branches that filter above the window (detections,
    placeholders, the roster) share it instead of re-reading the facts.
    """
    keys = [*run.scope, "facility_id", "sys_sample_code"]
    w = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0))).over(w) == F.lit(1) for name, cond in flags.items()}
    )


# What a row says about one result; a placeholder row says none of it.
RESULT_FIELDS = (
    "slot", "fraction", "cas_rn", "chemical_name", "result_label", "converted_result", "converted_result_unit",
    "action_level", "exceed_flag", "detected",
)


def number_with_placeholders(
    rows: DataFrame, result: Column, placeholder: Column, run: Run, keys: Sequence[str], order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Results numbered within their label group, and each distinct placeholder once, from one stream.

    Rows that are neither leave. ``_ph`` marks placeholders, distinct over
    ``columns``; their :data:`RESULT_FIELDS` are NULL. One window does both,
    on the sample's shuffle, so the facts are read and joined once.
    """
    ph = F.col("_ph")
    kept = rows.withColumn("_ph", F.coalesce(placeholder, F.lit(False))).filter(result | ph)
    marked = kept.withColumns({
        "_once": F.when(ph, F.struct(*columns)),
        "_lname": F.lower("chemical_name"),
        "fraction": F.when(~ph, F.col("fraction")),
    })
    numbered = number_slots(marked, [*run.scope, *keys, "_once"], order).filter(~ph | (F.col("slot") == 1))
    return numbered.withColumns({c: F.when(~ph, F.col(c)) for c in RESULT_FIELDS}).drop("_once", "_lname")


#: What only detections show: a non-detect may just stand for its sample.
DETECTION_FIELDS = (
    "test_id", "cas_rn", "chemical_name", "grp_name", "parameter", "converted_result", "converted_result_unit", "result_label",
    "action_level", "action_level_unit", "exceed_flag", "detected",
)


def detects_pass(
    t: Tables, run: Run, fraction: bool = False, with_alias: bool = False, check_unit: bool = True
) -> DataFrame:
    """Detections and non-detects of normal samples and duplicates, read once.

    ``_in_fraction`` marks rows of the report's fraction (always true
    without a fraction filter); ``_sample_detected`` marks samples with a
    qualifying detection in it. Non-detects leave :data:`DETECTION_FIELDS` blank,
    as most rows are non-detects and all are shuffled.
    """
    rows = base_rows(t, run, types=SAMPLE_TYPES, reportable_mode="exact", detects="both", with_alias=with_alias, coords="left",
                     by_sample=True)
    v = view_rows(t, run, rows, check_unit=check_unit)
    v = v.withColumn("_in_fraction", fraction_kept(run.dissolved) if fraction else F.lit(True))
    v = v.withColumns({c: F.when(F.col("detect_flag") == F.lit("Y"), F.col(c)) for c in DETECTION_FIELDS if c in v.columns})
    detection = (F.col("detect_flag") == F.lit("Y")) & F.col("_in_fraction")
    return sample_pass(v, run, {"_sample_detected": detection})


def is_detection() -> Column:
    return (F.col("detect_flag") == F.lit("Y")) & F.col("_in_fraction")


def is_nd_source(fraction: bool = True) -> Column:
    """Non-detects of normal samples, which may stand for an all-non-detect sample."""
    cond = (F.col("detect_flag") == F.lit("N")) & (F.col("sample_type_code") == F.lit("N"))
    return cond & F.col("_in_fraction") if fraction else cond


def detections_only(
    t: Tables, run: Run, fraction: bool = False, with_alias: bool = False, check_unit: bool = True
) -> DataFrame:
    """Qualifying detections alone, for a long table built without its placeholders."""
    rows = base_rows(
        t, run, types=SAMPLE_TYPES, reportable_mode="exact", detects="detects", with_alias=with_alias, coords="left"
    )
    v = view_rows(t, run, rows, check_unit=check_unit)
    return v.withColumn("_in_fraction", fraction_kept(run.dissolved) if fraction else F.lit(True))


def detects_long(t: Tables, run: Run) -> DataFrame:
    """Each qualifying detection, screened, labelled and numbered within its sample."""
    v = detections_only(t, run).withColumn("_lname", F.lower("chemical_name"))
    v = number_slots(v, [*run.scope, *DETECTS_SLOT_KEYS], DETECTS_SLOT_ORDER)
    return v.drop("_lname")


def detects_rows(t: Tables, run: Run) -> DataFrame:
    """The numbered detections and the placeholders of all-non-detect normal samples, in one stream."""
    rows = detects_pass(t, run).withColumn("status", placeholder_status(run.hide_unvalidated))
    ph = is_nd_source() & ~F.col("_sample_detected") & F.col("sys_sample_code").isNotNull()
    return number_with_placeholders(
        rows, is_detection(), ph, run, DETECTS_SLOT_KEYS, DETECTS_SLOT_ORDER, PLACEHOLDER_COLUMNS
    )


def detected_samples(t: Tables, run: Run, fraction: bool = False) -> DataFrame:
    """Distinct ``(site, sample, location)`` with a qualifying detection."""
    rows = base_rows(t, run, types=SAMPLE_TYPES, reportable_mode="exact", detects="detects", fraction=fraction)
    return rows.select(*run.scope, "facility_id", "sys_sample_code", "sys_loc_code").distinct()


PLACEHOLDER_COLUMNS = (
    "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date", "x_coord", "y_coord",
    "status",
)


def nd_placeholder_sources(t: Tables, run: Run) -> DataFrame:
    """Non-detect rows of normal samples that may stand for an all-non-detect sample."""
    return detects_pass(t, run).filter(is_nd_source()).withColumn("status", placeholder_status(run.hide_unvalidated))


def detects_placeholders(t: Tables, run: Run) -> DataFrame:
    """One placeholder row per all-non-detect normal sample (and status)."""
    src = nd_placeholder_sources(t, run).filter(~F.col("_sample_detected") & F.col("sys_sample_code").isNotNull())
    return (
        src.select(*run.scope, *PLACEHOLDER_COLUMNS)
        .distinct()
        .withColumns({"converted_result_unit": F.lit("--"), "is_placeholder": F.lit(True)})
    )


@dataclass
class Cells:
    """A report's label cells before the pivot.

    ``rows`` has the header columns, ``slot``, ``_ph`` (placeholder rows
    fill every slot) and the six cell texts. ``count_keys`` and
    ``count_name`` define K; ``order`` sorts the label rows.
    """

    rows: DataFrame
    header: list[str]
    count_keys: list[str]
    count_name: str
    order: list[Column]
    extra_keys: list[str]
    legacy_sample_column: str | None = None
    k_mode: str = "both"
    weight: str | None = None

    @property
    def group_keys(self) -> list[str]:
        keys = [*self.header, *self.extra_keys]
        return keys + [c for c in self.count_keys if c not in keys]

    def collect(self) -> DataFrame:
        """One row per label row with its cells (see :func:`collect_cells`)."""
        if self.weight:
            weight = F.col(self.weight)
        else:
            weight = F.when(F.col(self.count_name).isNotNull(), F.lit(1)).otherwise(F.lit(0))
        return collect_cells(self.rows, self.group_keys, placeholder="_ph", weight=weight)

    def widths(self, grouped: DataFrame, scope) -> DataFrame:
        """K per scope: summed counts per count group, the highest slot, or the larger of both."""
        if self.k_mode == "top":
            return top_width(grouped, scope)
        return count_width(grouped, self.count_keys, scope, show_all=self.k_mode == "both")


def finish(cells: Cells, run: Run, legacy: bool, max_slots: int | None = None) -> DataFrame:
    """Pivot to K slots, order the label rows and spread the slots into columns.

    The fact joins run once: each label row's cells are collected and
    checkpointed to the cluster's checkpoint folder. K is read from that
    small table (the one value that reaches the driver, unless the caller
    fixes ``max_slots``), location widths are aggregated from it, and the
    slots are placed and padded from it.
    """
    checkpoint_dir(cells.rows.sparkSession)
    grouped = cells.collect().checkpoint(eager=True)
    k = max_slots if max_slots is not None else widest(cells.widths(grouped, ()))
    wide = place_cells(attach_widths(grouped, run.scope), cells.group_keys, k)
    if cells.order:
        wide = wide.orderBy(*cells.order)
    header: list[Column | str] = list(cells.header)
    if legacy:
        # The old layout cut the sample code, in some reports in a second location column. Rows are
        # grouped by the whole code, so samples that begin alike stay apart.
        name = cells.legacy_sample_column or "sys_sample_code"
        header = [cut(c).alias(name) if c == "sys_sample_code" else F.col(c) for c in cells.header]
    return flatten_slots(wide, header, k, legacy)


def sized_labels(cells: Cells, scope: Sequence[str], run: Run) -> DataFrame:
    """The label rows with ``slots`` as an array, as long as each ``scope`` needs (a site, or a request).

    The collected label rows are stored once; K is an aggregate over
    them that joins back by ``scope``.
    """
    collected = cells.collect()
    folder = f"{checkpoint_dir(collected.sparkSession)}/label-rows-{new_run_id()}"
    collected.write.parquet(folder, compression="zstd")
    grouped = collected.sparkSession.read.schema(collected.schema).parquet(folder)
    keyed = attach_widths(grouped, run.scope).join(cells.widths(grouped, scope), list(scope))
    return place_cells(keyed, [*cells.group_keys, "k"], F.col("k")).select(*cells.header, "slots")


def layout(
    pad_name: bool | Column,
    pad_label: bool | Column,
    bold: bool | Column | None = None,
    name: str | None = None,
    label: str | None = None,
) -> list[Column]:
    """Layout columns of a cell: what to pad, whether to bold, and the text
    lengths that count towards the location's widths. Bold defaults to the
    exceedance flag."""
    def lit(v):
        return F.lit(v) if isinstance(v, bool) else v

    bold_col = (F.col("exceed_flag") == F.lit("1")) if bold is None else lit(bold)
    return [
        lit(pad_name).alias("_pad_name"),
        lit(pad_label).alias("_pad_label"),
        F.coalesce(bold_col, F.lit(False)).alias("_bold"),
        (F.length(F.rtrim(F.col(name))) if name else F.lit(None)).cast("int").alias("_len_name"),
        (F.length(F.rtrim(F.col(label))) if label else F.lit(None)).cast("int").alias("_len_label"),
    ]


def with_group_name(rows: DataFrame, run: Run) -> DataFrame:
    """Attach the group name shown in the header (a request's own, for a batch)."""
    if run.settings is not None and "_grp_name" not in rows.columns:
        rows = rows.join(run.settings.select(*run.scope, "_grp_name"), list(run.scope))
    return rows.withColumn("mth_grp_name", run.group_name)


def _date_columns() -> dict[str, Column]:
    return {
        "_date": F.col("sample_date"),
        "sample_date": F.date_format("sample_date", "MM/dd/yyyy"),
    }


def _shown(placeholder: Column | str, result: Column | str) -> Column:
    """The cell text of a placeholder row, or of a result row."""
    text = F.lit(placeholder) if isinstance(placeholder, str) else placeholder
    return F.when(F.col("_ph"), text).otherwise(F.col(result) if isinstance(result, str) else result)


def detects_cells(t: Tables, run: Run, max_slots: int | None = None) -> Cells:
    """R1: K counts detections only; names padded per location plus three."""
    rows = detects_rows(t, run)
    if max_slots is not None:
        rows = guard_slots(rows, max_slots)
    rows = rows.select(
        *run.scope, "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date",
        "x_coord", "y_coord", "slot", "_ph",
        _shown("--", "converted_result_unit").alias("Units"),
        _shown("No Detections", "chemical_name").alias("chem"),
        _shown("--", "result_label").alias("result_label"),
        _shown("", plain_decimal("converted_result")).alias("result_value"),
        _shown("", level_text()).alias("screening_level"),
        _shown("", "detected").alias("detect_flag"),
        _shown("", "exceed_flag").alias("exceed_flag"),
        F.col("chemical_name").alias("_count_name"),
        *layout(pad_name=~F.col("_ph"), pad_label=False, name="chemical_name"),
    )
    rows = rows.withColumn("_type_code", F.col("sample_type_code"))
    rows = with_group_name(rows, run).withColumns(_date_columns()).withColumn("sample_type_code", type_label())
    header = [
        *run.scope, "facility_id", "task_code", "mth_grp_name", "sys_sample_code", "sys_loc_code", "sample_type_code",
        "sample_date", "x_coord", "y_coord", "Units",
    ]
    count_keys = [*run.scope, "facility_id", "sys_sample_code", "sys_loc_code", "task_code", "_type_code"]
    return Cells(rows, header, count_keys, "_count_name", [], [], legacy_sample_column="sample_loc_code")


def detects_wide(t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None) -> DataFrame:
    return finish(detects_cells(t, run, max_slots), run, legacy, max_slots)


def site_labels(t: Tables, spec: ReportSpec) -> DataFrame:
    """The detects labels of every site at once; each site's ``slots`` are as long as its highest slot."""
    run = spec_run(t, spec)
    return sized_labels(detects_cells(t, run), ["facility_id"], run).withColumnRenamed("Units", "units")


# ---------------------------------------------------------------- fraction (R2)

FRACTION_SLOT_KEYS = ("facility_id", "sys_sample_code", "sys_loc_code", "sample_type_code", "task_code", "sample_date")
FRACTION_SLOT_ORDER = (
    "_lname", "cas_rn", "converted_result", "x_coord", "y_coord", "converted_result_unit", "fraction", "result_label",
    "display_name", "action_level", "action_level_unit", "test_id",
)


def fraction_pass(t: Tables, run: Run) -> DataFrame:
    """The fraction report's candidate rows with aliases and area names, read once."""
    rows = detects_pass(t, run, fraction=True, with_alias=True, check_unit=not run.legacy_levels)
    return attach_area(t, rows)


def fraction_long(t: Tables, run: Run) -> DataFrame:
    """Detections of one fraction with aliases, area names and slots by stored name."""
    v = attach_area(t, detections_only(t, run, True, True, not run.legacy_levels)).filter(is_detection())
    v = v.withColumns({"display_name": F.coalesce("parameter", "chemical_name"), "_lname": F.lower("chemical_name")})
    v = number_slots(v, [*run.scope, *FRACTION_SLOT_KEYS], FRACTION_SLOT_ORDER)
    return v.drop("_lname")


def attach_area(t: Tables, v: DataFrame) -> DataFrame:
    sub = t.subfacility.select("facility_id", "subfacility_code", "subfacility_name").distinct()
    return v.join(sub, ["facility_id", "subfacility_code"], "left").withColumn("loc_name", cut("loc_name"))


def fraction_rows(t: Tables, run: Run, legacy: bool = False, no_detected_set: bool = False) -> DataFrame:
    """Detections of the fraction, and ``All ND`` rows of normal samples without one, in one stream.

    The old procedure read non-detects of every fraction (``legacy``) and,
    with no event list, split a NULL list for its detected set, leaving it
    empty (``no_detected_set``).
    """
    rows = fraction_pass(t, run).withColumns(
        {"status": placeholder_status(run.hide_unvalidated), "display_name": F.coalesce("parameter", "chemical_name")}
    )
    ph = is_nd_source(fraction=not legacy) & F.col("sys_sample_code").isNotNull()
    if not no_detected_set:
        ph = ph & ~F.col("_sample_detected")
    return number_with_placeholders(
        rows, is_detection(), ph, run, FRACTION_SLOT_KEYS, FRACTION_SLOT_ORDER,
        [*PLACEHOLDER_COLUMNS, "subfacility_name", "loc_name"],
    ).withColumns({"display_name": _shown("All ND", "display_name"), "result_label": _shown(F.col("status"), "result_label")})


def fraction_cells(
    t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None, no_task_list: bool = False
) -> Cells:
    """R2: names (aliases) and labels padded; K counts ``All ND`` rows too."""
    rows = fraction_rows(t, run, legacy, no_detected_set=legacy and no_task_list)
    if max_slots is not None:
        rows = guard_slots(rows, max_slots)
    # Placeholder status texts widen the location's labels although the
    # placeholder cell itself shows '--'.
    cells = rows.select(
        *run.scope, "facility_id", "subfacility_name", "task_code", "sys_sample_code", "sys_loc_code", "loc_name",
        "sample_type_code", "sample_date", "x_coord", "y_coord", "slot", "_ph",
        _shown("--", "converted_result_unit").alias("Units"),
        F.col("display_name").alias("_count_name"),
        F.col("display_name").alias("chem"),
        _shown("--", "result_label").alias("result_label"),
        *layout(pad_name=True, pad_label=~F.col("_ph"), name="display_name", label="result_label"),
        _shown("", plain_decimal("converted_result")).alias("result_value"),
        _shown("", level_text()).alias("screening_level"),
        _shown("", "detected").alias("detect_flag"),
        _shown("", "exceed_flag").alias("exceed_flag"),
    )
    cells = with_group_name(cells.withColumn("_type_code", F.col("sample_type_code")), run)
    cells = cells.withColumns(_date_columns())
    cells = cells.withColumns({"sample_type_code": type_label(), "location_name": F.col("loc_name")})
    header = [
        *run.scope, "facility_id", "subfacility_name", "task_code", "mth_grp_name", "sys_sample_code", "sys_loc_code",
        "location_name", "sample_type_code", "sample_date", "x_coord", "y_coord", "Units",
    ]
    count_keys = [*run.scope, "facility_id", "sys_sample_code", "sys_loc_code", "task_code", "_type_code", "_date"]
    order_date = F.col("sample_date") if legacy else F.col("_date")
    order = [
        *[F.col(c).asc_nulls_first() for c in (*run.scope, "facility_id", "subfacility_name", "task_code", "sys_loc_code")],
        order_date.asc_nulls_first(), F.col("sys_sample_code").asc_nulls_first(),
    ]
    return Cells(cells, header, count_keys, "_count_name", order, ["_date"])


def fraction_wide(
    t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None, no_task_list: bool = False
) -> DataFrame:
    cells = fraction_cells(t, run, legacy, max_slots, no_task_list)
    return finish(cells, run, legacy, max_slots)


# ---------------------------------------------------------------- detects and non-detects (R3)

DETAIL_SLOT_KEYS = (
    "facility_id", "sys_sample_code", "sys_loc_code", "sample_type_code", "task_code", "sample_date", "fraction",
)
DETAIL_SLOT_ORDER = (
    "_lname", "cas_rn", "converted_result", "x_coord", "y_coord", "converted_result_unit", "result_label", "detect_flag",
    "action_level", "action_level_unit", "test_id",
)
ROSTER_COLUMNS = (
    "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date", "x_coord", "y_coord",
)


def details_pass(t: Tables, run: Run) -> DataFrame:
    """Eligible rows with a coordinate, read once; ``_is_detail`` marks long-table rows
    and ``_sample_has_detail`` samples that have one."""
    rows = base_rows(t, run, types=SAMPLE_TYPES, reportable_mode="starts", detects=None, coords="inner", by_sample=True)
    v = view_rows(t, run, rows)
    v = v.withColumn("_is_detail", detect_filter("by_run", run))
    return sample_pass(v, run, {"_sample_has_detail": F.col("_is_detail")})


def sample_roster(t: Tables, run: Run) -> DataFrame:
    """Every eligible sample of the group, detected or not, with chosen coordinates."""
    rows = base_rows(t, run, types=SAMPLE_TYPES, reportable_mode="starts", detects=None, coords="inner")
    return rows.select(*run.scope, *ROSTER_COLUMNS).distinct()


def samples_without_details(t: Tables, run: Run) -> DataFrame:
    """Roster rows whose sample has no row in the long table, from the pass that makes both."""
    missing = ~F.col("_sample_has_detail") | F.col("sys_sample_code").isNull()
    return details_pass(t, run).filter(missing).select(*run.scope, *ROSTER_COLUMNS).distinct()


DETAILS_COLUMNS = (
    "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "fraction", "sample_date",
    "x_coord", "y_coord", "slot", "chemical_name", "result_label", "result_value", "action_level", "detect_flag",
    "exceed_flag", "converted_result_unit", "is_placeholder",
)


def report_details(t: Tables, run: Run, legacy: bool = False) -> DataFrame:
    """The unpadded long table of the detects-and-non-detects report.

    Detections (and non-detects unless detections only) with a coordinate,
    numbered, and a placeholder for each roster sample that has none.
    """
    rows = number_with_placeholders(
        details_pass(t, run), F.col("_is_detail"), ~F.col("_sample_has_detail"), run, DETAIL_SLOT_KEYS, DETAIL_SLOT_ORDER,
        ROSTER_COLUMNS,
    )
    long = rows.select(
        *run.scope, "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "fraction",
        "sample_date", "x_coord", "y_coord", "slot", "chemical_name",
        _shown("No Detections", "result_label").alias("result_label"), F.col("converted_result").alias("result_value"),
        "action_level", _shown("0", "detected").alias("detect_flag"), _shown("", "exceed_flag").alias("exceed_flag"),
        "converted_result_unit", F.col("_ph").alias("is_placeholder"),
    )
    if not legacy:
        return long
    # The old placeholders took event, sample code, type and fraction from
    # the unmatched side, so all four are NULL and samples fall together.
    ph = long.filter("is_placeholder").withColumns(
        {c: F.lit(None).cast("string") for c in ("task_code", "sys_sample_code", "sample_type_code")}
    )
    return long.filter(~F.col("is_placeholder")).unionByName(ph.distinct())


def detects_nds_cells(t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None) -> Cells:
    """R3: one row per sample and fraction; names and labels padded."""
    long = report_details(t, run, legacy)
    if max_slots is not None:
        long = guard_slots(long, max_slots)
    ph = F.col("is_placeholder")
    cells = long.select(
        *run.scope, "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date",
        F.col("fraction").alias("Total_or_Dissolved"), "x_coord", "y_coord",
        F.col("converted_result_unit").alias("Units"), "slot", ph.alias("_ph"),
        F.when(ph, F.lit("No Detections")).otherwise(F.col("chemical_name")).alias("_count_name"),
        F.when(ph, F.lit("No Detections")).otherwise(F.col("chemical_name")).alias("chem"),
        F.when(ph, F.lit("--")).otherwise(F.col("result_label")).alias("result_label"),
        *layout(pad_name=~ph, pad_label=~ph, bold=~ph & (F.col("exceed_flag") == F.lit("1")),
                name="chemical_name", label="result_label"),
        F.when(ph, F.lit("")).otherwise(plain_decimal("result_value")).alias("result_value"),
        F.when(ph, F.lit("")).otherwise(level_text()).alias("screening_level"),
        F.when(ph, F.lit("")).otherwise(F.col("detect_flag")).alias("detect_flag"),
        "exceed_flag",
    )
    cells = with_group_name(cells.withColumn("_type_code", F.col("sample_type_code")), run)
    cells = cells.withColumns(_date_columns()).withColumn("sample_type_code", type_label())
    header = [
        *run.scope, "facility_id", "task_code", "mth_grp_name", "sys_sample_code", "sys_loc_code", "sample_type_code",
        "sample_date", "Total_or_Dissolved", "x_coord", "y_coord", "Units",
    ]
    count_keys = [*run.scope, "facility_id", "sys_sample_code", "sys_loc_code", "_type_code", "Total_or_Dissolved"]
    order_date = F.col("sample_date") if legacy else F.col("_date")
    order = [
        *[F.col(c).asc_nulls_first() for c in (*run.scope, "facility_id", "sys_loc_code")],
        order_date.asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("Total_or_Dissolved", "sample_type_code", "sys_sample_code")],
    ]
    return Cells(cells, header, count_keys, "_count_name", order, ["_date"])


def detects_nds_wide(t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None) -> DataFrame:
    cells = detects_nds_cells(t, run, legacy, max_slots)
    return finish(cells, run, legacy, max_slots)


# ---------------------------------------------------------------- depth (R4)

DEPTH_RANK_KEYS = ("facility_id", "sys_loc_code", "sample_type_code", "start_depth")


def depth_long(t: Tables, run: Run) -> DataFrame:
    """Every group result by location, date, type and depth; a name keeps its slot across dates."""
    def rows(coords: str | None) -> DataFrame:
        return base_rows(t, run, types=SAMPLE_TYPES, reportable_mode="starts", detects=None, coords=coords)

    v = view_rows(t, run, rows("left")).withColumn("sample_depth", depth_label())
    keys = [*run.scope, *DEPTH_RANK_KEYS]
    return rank_depth_slots(v, keys, names=distinct_names(rows(None), keys, t.lookup("analyte")))


def depth_cells(t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None) -> Cells:
    """R4: one row per location, date, type and depth; names and labels padded.

    Repeats of one analyte on one label row share a slot; the cell shows
    one whole result, the detection first, then the highest value.
    """
    long = depth_long(t, run)
    if max_slots is not None:
        long = guard_slots(long, max_slots)
    cells = long.select(
        *run.scope, "facility_id", "task_code", "sys_loc_code", "sample_type_code", "sample_date", "x_coord", "y_coord",
        F.col("converted_result_unit").alias("Units"), "sample_depth", "slot",
        F.col("chemical_name").alias("chem"),
        "result_label",
        *layout(pad_name=True, pad_label=True, name="chemical_name", label="result_label"),
        plain_decimal("converted_result").alias("result_value"),
        level_text().alias("screening_level"),
        F.col("detected").alias("detect_flag"),
        "exceed_flag",
        "converted_result",
        F.lit(False).alias("_ph"),
        F.col("chemical_name").alias("_count_name"),
    )
    cells = with_group_name(cells, run).withColumns(
        {"_date": F.col("sample_date"), "sample_date": F.date_format("sample_date", "MM/dd/yyyy")}
    )
    header = [
        *run.scope, "facility_id", "task_code", "mth_grp_name", "sys_loc_code", "sample_type_code", "sample_date",
        "x_coord", "y_coord", "Units", "sample_depth",
    ]
    pick = Window.partitionBy(*header, "_date", "slot")
    best = (
        number_slots(
            cells, [*header, "_date", "slot"],
            [F.col("detect_flag").desc(), F.col("converted_result").desc_nulls_last(), "result_label",
             "screening_level", "exceed_flag", "chem"],
            out="_pick",
        )
        .withColumns(
            {
                "_w": F.count(F.lit(1)).over(pick),
                # Every repeat sharing the shown cell still widens the location.
                "_len_label": F.max("_len_label").over(pick),
            }
        )
        .filter(F.col("_pick") == 1)
        .drop("_pick", "converted_result")
    )
    # The old layout sized the table by the most result rows on one date
    # and silently dropped any slot above that count; ``_w`` carries the
    # rows each shown cell stands for.
    count_keys = [*run.scope, "facility_id", "task_code", "sys_loc_code", "sample_type_code", "_date", "sample_depth"]
    order_date = F.col("sample_date") if legacy else F.col("_date")
    order = [
        *[F.col(c).asc_nulls_first() for c in (*run.scope, "facility_id", "sys_loc_code")],
        order_date.asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in ("sample_type_code", "sample_depth", "task_code")],
    ]
    return Cells(best, header, count_keys, "_count_name", order, ["_date"],
                 k_mode="count" if legacy else "top", weight="_w")


def depth_wide(t: Tables, run: Run, legacy: bool = False, max_slots: int | None = None) -> DataFrame:
    return finish(depth_cells(t, run, legacy, max_slots), run, legacy, max_slots)


# ---------------------------------------------------------------- entry points by spec

def run_for(t: Tables, spec: ReportSpec, convert_levels: bool = True) -> Run:
    return spec_run(t, spec, convert_levels=convert_levels)


def detects_report(t: Tables, spec: ReportSpec) -> DataFrame:
    return detects_wide(t, run_for(t, spec), spec.legacy, spec.max_slots)


def fraction_report(t: Tables, spec: ReportSpec) -> DataFrame:
    legacy = spec.legacy
    run = run_for(t, spec, convert_levels=not legacy)
    run.legacy_levels = legacy
    return fraction_wide(t, run, legacy, spec.max_slots, no_task_list=spec.tasks is None)


def detects_nds_report(t: Tables, spec: ReportSpec) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Roster, long table and label table."""
    run = run_for(t, spec)
    roster, long = sample_roster(t, run), report_details(t, run, spec.legacy)
    wide = detects_nds_wide(t, run, spec.legacy, spec.max_slots)
    return roster, long, wide


def depth_report(t: Tables, spec: ReportSpec) -> DataFrame:
    return depth_wide(t, run_for(t, spec), spec.legacy, spec.max_slots)
