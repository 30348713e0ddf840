"""Named jobs: each takes ``(spark, source)`` and returns a DataFrame.

``source`` names the base tables: a raw folder, a folder of stored tables or a
catalog schema (see :mod:`sitelabels.sources.tables`).
Each job runs one operator or report over the whole tables with the
parameter set the site team uses for it; keyword arguments change them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import fold_fraction, norm_text, norm_unit
from sitelabels.functions.text import (
    bold,
    clean_qualifier,
    cut,
    date_text,
    depth_label,
    pad,
    plain_decimal,
    thousands,
    with_result_label,
)
from sitelabels.operators import joins as J
from sitelabels.operators import selection as S
from sitelabels.operators.layout import attach_location_widths, order_positions
from sitelabels.operators.layout import location_widths as widths_of
from sitelabels.operators.placeholders import collapse_nd_samples as collapse
from sitelabels.operators.placeholders import placeholder_status
from sitelabels.operators.screening import attach_screening_levels as attach_levels
from sitelabels.operators.screening import detected, exceeds
from sitelabels.operators.screening import screening_levels as levels_of
from sitelabels.operators.slots import number_slots as number
from sitelabels.operators.slots import collect_cells, distinct_names, place_cells, top_width
from sitelabels.operators.slots import rank_depth_slots as dense_slots
from sitelabels.operators.slots import slot_count as count_slots
from sitelabels.operators.slots import unpivot_slots
from sitelabels.plans import exceedances as E
from sitelabels.plans import reports as R
from sitelabels.plans import statistics as ST
from sitelabels.plans.checks import checked_laws, dimension_key_repeats, label_law_violations, warn_of_key_repeats
from sitelabels.plans.runs import base_rows, spec_run, view_rows
from sitelabels.sources import tables as T
from sitelabels.sources.sinks import checkpoint_dir, output_root
from sitelabels.sources.sinks import write_labels as store
from sitelabels.spec import AIR_BTEX, GW_PAHS_DISSOLVED, GW_VOLATILES, ReportSpec

UNITS = "ug/l"
COORDS = "SP-III-FT"
LEVEL_SET = "sl-gw-2015"
SITE = 47
COCS = "gw site COCs"


#: The names under which a mapping tool finds the latest stored labels.
EXCEEDANCE_VIEW = "sample_exceedance_labels"
FRACTION_VIEW = "fraction_labels"


def _tables(spark: SparkSession, source: str) -> T.Tables:
    return T.open_tables(spark, source)


def _report_tables(spark: SparkSession, source: str) -> T.Tables:
    """The tables of a report, after repeated keys of the lookup tables have been reported in the log."""
    t = _tables(spark, source)
    warn_of_key_repeats(t)
    return t


# ---------------------------------------------------------------- sources

def load_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Normalise every base table, store them for the report jobs, return the results table."""
    t = _tables(spark, source)
    target = target or f"{output_root(spark)}/normalised"
    T.stage_tables(t, target)
    staged = T.load_staged(spark, target)
    return staged.result.select(*T.RESULT_COLUMNS)


def join_sample_results(spark: SparkSession, source: str) -> DataFrame:
    return J.join_sample_results(_tables(spark, source))


def results_view(spark: SparkSession, source: str, units: str = UNITS, coord_type: str = COORDS) -> DataFrame:
    return J.results_view(_tables(spark, source), norm_unit(units), coord_type)


def write_labels(
    spark: SparkSession, source: str, target: str | None = None, view: str | None = EXCEEDANCE_VIEW
) -> DataFrame:
    """Store the sample exceedances as a label table and return what was stored.

    A mapping tool reads the table by the name ``view``, which always shows
    the latest run alone; each run replaces what that name stands for.
    """
    target = target or f"{output_root(spark)}/labels/sample_exceedances"
    return store(sample_exceedances(spark, source), target, view)


# ---------------------------------------------------------------- row filters and flags

def filter_facility(spark: SparkSession, source: str, facility: int = SITE) -> DataFrame:
    t = _tables(spark, source)
    view = J.results_view(t, UNITS, COORDS)
    return S.filter_facility(view, facility).select("facility_id", "sample_id", "test_id", "cas_rn", "converted_result")


def filter_sample_types(spark: SparkSession, source: str) -> DataFrame:
    s = _tables(spark, source).sample
    return S.filter_sample_types(s).select(
        "sample_id", "sample_type_code", S.placeholder_eligible().alias("placeholder_eligible")
    )


def filter_reportable(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return r.select(
        "test_id", "cas_rn", "reportable_result",
        S.reportable("exact").alias("exact_yes"), S.reportable("starts").alias("starts_y"),
    )


def filter_target_results(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return S.filter_target_results(r).select("test_id", "cas_rn", "result_type_code", "result_value")


def filter_detects(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return r.select(
        "test_id", "cas_rn", "detect_flag",
        S.detect_mode("detects").alias("in_detects"), S.detect_mode("nds").alias("in_nds"),
        S.detect_mode("both").alias("in_both"),
    )


def filter_fraction(spark: SparkSession, source: str) -> DataFrame:
    te = _tables(spark, source).test
    return te.select(
        "test_id", fold_fraction("fraction").alias("folded_fraction"),
        S.fraction_kept(False).alias("total"), S.fraction_kept(True).alias("dissolved"),
    )


def fold_fractions(spark: SparkSession, source: str) -> DataFrame:
    te = _tables(spark, source).test
    return te.select("test_id", fold_fraction("fraction").alias("folded"))


def flag_detects(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return r.select("test_id", "cas_rn", "detect_flag", detected().alias("detected"))


def label_sample_types(spark: SparkSession, source: str) -> DataFrame:
    s = _tables(spark, source).sample
    return s.select("sample_id", R.type_label().alias("type_label"))


def clean_qualifiers(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return r.select("test_id", "cas_rn", "reporting_qualifier", clean_qualifier("reporting_qualifier").alias("label_qualifier"))


def format_thousands(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return r.select("test_id", "cas_rn", "result_value", thousands("result_value").alias("value_text"))


def format_result_labels(spark: SparkSession, source: str) -> DataFrame:
    r = _tables(spark, source).result
    return with_result_label(r, "result_value").select("test_id", "cas_rn", "result_label")


def convert_units(spark: SparkSession, source: str, units: str = UNITS) -> DataFrame:
    t = _tables(spark, source)
    out = J.convert_units(t.result, norm_unit(units), t.lookup("factors"), flag="converted")
    return out.select("test_id", "cas_rn", "converted_result", "converted_result_unit", "converted")


def label_depths(spark: SparkSession, source: str) -> DataFrame:
    s = _tables(spark, source).sample
    return s.select("sample_id", depth_label().alias("depth_label"))


def format_sample_dates(spark: SparkSession, source: str) -> DataFrame:
    s = _tables(spark, source).sample
    return s.select("sample_id", date_text().alias("date_text"))


def cast_header(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    loc = t.location.select("facility_id", "sys_loc_code", "loc_name")
    return t.sample.join(loc, ["facility_id", "sys_loc_code"], "left").select(
        "sample_id", "sys_sample_code", cut("sys_sample_code").alias("legacy_sample_code"), cut("loc_name").alias("loc_name")
    )


# ---------------------------------------------------------------- parameters: events, groups, levels

def select_tasks(spark: SparkSession, source: str, facility: int = SITE,
                 codes: str | None = "ROW_GW_2016_3Q|gw_2016_3q | GW_2030_1Q|") -> DataFrame:
    return S.select_tasks(_tables(spark, source).sample, codes, facility).select("task_code")


def number_tasks(spark: SparkSession, source: str, facility: int = SITE) -> DataFrame:
    return S.number_tasks(S.select_tasks(_tables(spark, source).sample, None, facility)).select("task_code", "task_id")


def filter_by_list(spark: SparkSession, source: str, codes: str | None = "ROW_GW_2016_3Q| gw_2016_3q||SV_2017_COMP") -> DataFrame:
    s = _tables(spark, source).sample
    return S.filter_by_list(s, "task_code", codes).select("sample_id", "facility_id", "task_code")


def resolve_method_group(spark: SparkSession, source: str, group: str | None = COCS, params: str | None = None) -> DataFrame:
    t = _tables(spark, source)
    return S.resolve_method_group(t.lookup("members"), t.lookup("analyte"), group, params)


def alias_analytes(spark: SparkSession, source: str, group: str = COCS) -> DataFrame:
    t = _tables(spark, source)
    m = S.resolve_method_group(t.lookup("members"), t.lookup("analyte"), group)
    return m.join(t.lookup("analyte").select("cas_rn", "chemical_name"), "cas_rn").select(
        "analytic_method", "fraction", "cas_rn",
        F.coalesce("parameter", "chemical_name").alias("display_name"), F.col("chemical_name").alias("sort_name"),
    )


def screening_levels(spark: SparkSession, source: str, level_set: str = LEVEL_SET, units: str = UNITS) -> DataFrame:
    t = _tables(spark, source)
    return levels_of(t.lookup("levels"), t.lookup("factors"), level_set, units)


def _view_with_levels(t: T.Tables) -> DataFrame:
    view = J.results_view(t, UNITS, COORDS)
    return attach_levels(view, levels_of(t.lookup("levels"), t.lookup("factors"), LEVEL_SET, UNITS))


def attach_screening_levels(spark: SparkSession, source: str) -> DataFrame:
    v = _view_with_levels(_tables(spark, source))
    return v.select(
        "facility_id", "sample_id", "test_id", "cas_rn", "converted_result", "converted_result_unit", "detect_flag",
        "action_level", "action_level_unit",
    )


def flag_exceedances(spark: SparkSession, source: str) -> DataFrame:
    v = _view_with_levels(_tables(spark, source))
    return v.select(
        "facility_id", "sample_id", "test_id", "cas_rn", "converted_result", "converted_result_unit", "action_level",
        detected().alias("detected"), exceeds(UNITS).alias("exceed_flag"),
    )


def format_values(spark: SparkSession, source: str) -> DataFrame:
    v = _view_with_levels(_tables(spark, source))
    return v.select(
        "test_id", "cas_rn", plain_decimal("converted_result").alias("value_text"), R.level_text().alias("level_text")
    )


def join_method_group(spark: SparkSession, source: str, group: str = "gw volatiles") -> DataFrame:
    t = _tables(spark, source)
    view = J.results_view(t, UNITS, COORDS)
    members = S.resolve_method_group(t.lookup("members"), t.lookup("analyte"), group)
    return S.join_method_group(view, members).select(
        "facility_id", "sample_id", "test_id", "cas_rn", "fraction", "grp_name", "parameter"
    )


def join_tasks(spark: SparkSession, source: str, facility: int = SITE) -> DataFrame:
    t = _tables(spark, source)
    view = S.filter_facility(J.results_view(t, UNITS, COORDS), facility)
    tasks = S.number_tasks(S.select_tasks(t.sample, None, facility))
    return S.join_tasks(view, tasks).select("sample_id", "test_id", "cas_rn", "task_code", "task_id")


def attach_subfacility(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return J.attach_subfacility(t.location, t.subfacility)


def attach_coordinates(spark: SparkSession, source: str, coord_type: str = COORDS) -> DataFrame:
    t = _tables(spark, source)
    s = t.sample.select("sample_id", "facility_id", "sys_loc_code")
    return J.attach_coordinates(s, t.coordinate, coord_type, "inner").select(
        "sample_id", "facility_id", "sys_loc_code", "x_coord", "y_coord"
    )


def expand_request_lists(spark: SparkSession, source: str) -> DataFrame:
    from sitelabels.plans.batch import request_events

    t = _tables(spark, source)
    return request_events(t).select("request_id", "task_code", "known")


def check_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    return dimension_key_repeats(_tables(spark, source))


# ---------------------------------------------------------------- detects report pieces

LONG_COLUMNS = (
    "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date", "x_coord",
    "y_coord", "slot", "chemical_name", "cas_rn", "fraction", "result_label", "converted_result",
    "converted_result_unit", "action_level", "exceed_flag",
)


def _detects_long(t: T.Tables, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    run = spec_run(t, spec)
    return R.detects_long(t, run).withColumn("sample_date", F.col("sample_date_text"))


def long_results(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    return _detects_long(_tables(spark, source), spec).select(*LONG_COLUMNS)


def sample_exceedances(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    """Every site's qualifying detections with their screening level and exceedance flag."""
    t = _tables(spark, source)
    run = spec_run(t, spec)
    rows = base_rows(t, run, types=R.SAMPLE_TYPES, reportable_mode="exact", detects="detects", coords="left")
    return view_rows(t, run, rows).select(
        "facility_id", "sys_sample_code", "sys_loc_code", "task_code", "sample_type_code", "cas_rn", "chemical_name",
        "converted_result", "converted_result_unit", "action_level", "exceed_flag",
    )


def detected_samples(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    t = _tables(spark, source)
    return R.detected_samples(t, spec_run(t, spec))


def number_slots(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    rows = J.join_sample_results(t).filter((F.col("detect_flag") == "Y") & (F.col("result_type_code") == "TRG"))
    rows = rows.withColumn("_lname", F.lower("chemical_name"))
    out = number(
        rows,
        ["facility_id", "sys_sample_code", "sys_loc_code", "sample_type_code", "task_code"],
        ["_lname", "cas_rn", "fraction", "result_value", "test_id", "sample_id"],
    )
    return out.select("facility_id", "sample_id", "test_id", "cas_rn", "chemical_name", "slot")


def rank_depth_slots(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    rows = J.join_sample_results(t).filter(F.col("result_type_code") == "TRG")
    keys = ["facility_id", "sys_loc_code", "sample_type_code", "start_depth"]
    names = distinct_names(rows, keys, t.lookup("analyte"))
    return dense_slots(names, keys, names=names).select(*keys, "chemical_name", "slot")


SLOT_GROUP = ["facility_id", "sys_sample_code", "sys_loc_code", "task_code", "sample_type_code"]


def slot_count(spark: SparkSession, source: str) -> DataFrame:
    long = _detects_long(_tables(spark, source))
    return count_slots(long, SLOT_GROUP, ["facility_id"])


def location_widths(spark: SparkSession, source: str) -> DataFrame:
    long = _detects_long(_tables(spark, source))
    return widths_of(long, {"name_width": "chemical_name", "label_width": "result_label"})


def _stored_texts(spark: SparkSession, source: str) -> DataFrame:
    """The long table's names and labels, stored once: widths are taken from the copy, not from the results again."""
    checkpoint_dir(spark)
    return _detects_long(_tables(spark, source)).select(
        "facility_id", "sys_sample_code", "sys_loc_code", "slot", "chemical_name", "result_label", "exceed_flag"
    ).checkpoint()


def attach_location_width(spark: SparkSession, source: str) -> DataFrame:
    return _with_name_width(_stored_texts(spark, source)).select(
        "facility_id", "sys_sample_code", "sys_loc_code", "slot", "chemical_name", "loc_width"
    )


def _with_name_width(long: DataFrame) -> DataFrame:
    widths = widths_of(long, {"loc_width": "chemical_name"})
    return attach_location_widths(long, widths)


def pad_columns(spark: SparkSession, source: str) -> DataFrame:
    rows = _with_name_width(_stored_texts(spark, source))
    return rows.select(
        "facility_id", "sys_sample_code", "sys_loc_code", "slot", pad("chemical_name", "loc_width", 3).alias("padded_name")
    )


def mark_exceedances(spark: SparkSession, source: str) -> DataFrame:
    long = _stored_texts(spark, source)
    widths = widths_of(long, {"label_width": "result_label"})
    rows = attach_location_widths(long, widths)
    return rows.select(
        "facility_id", "sys_sample_code", "sys_loc_code", "slot",
        bold(pad("result_label", "label_width", 0), "exceed_flag").alias("marked_label"),
    )


def pivot_slots(spark: SparkSession, source: str) -> DataFrame:
    """Long detects rows pivoted into one row per label with exactly K slots.

    Each label row's cells are collected once and checkpointed; K, the
    largest slot, is then a scalar subquery over that small table, so the
    output schema does not depend on it and no value passes the driver.
    """
    long = _detects_long(_tables(spark, source))
    cells = long.select(
        "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date", "x_coord",
        "y_coord", F.col("converted_result_unit").alias("units"), "slot",
        F.col("chemical_name").alias("chem"),
        bold("result_label", "exceed_flag").alias("result_label"),
        plain_decimal("converted_result").alias("result_value"),
        R.level_text().alias("screening_level"),
        F.lit("1").alias("detect_flag"),
        "exceed_flag",
    )
    keys = ["facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date",
            "x_coord", "y_coord", "units"]
    checkpoint_dir(spark)
    grouped = collect_cells(cells, keys).checkpoint(eager=True)
    k = top_width(grouped).select("k").scalar()
    return place_cells(grouped, keys, k)


def unpivot_labels(spark: SparkSession, source: str) -> DataFrame:
    wide = pivot_slots(spark, source)
    header = ["facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "sample_date", "units"]
    return unpivot_slots(wide, header)


# ---------------------------------------------------------------- placeholders

def _placeholder_rows(t: T.Tables, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    run = spec_run(t, spec)
    return R.detects_placeholders(t, run)


def _nd_sources(t: T.Tables, spec: ReportSpec) -> DataFrame:
    """Non-detects of normal samples, taken before screening: an analyte with two levels would come twice."""
    run = spec_run(t, spec)
    return R.nd_placeholder_sources(t, replace(run, levels=run.levels.where(F.lit(False))))


def nd_placeholders(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    """'No Detections' rows of normal samples with non-detects, with their status when unvalidated
    results are shown (``status``) and when they are hidden (``status_hidden``)."""
    src = _nd_sources(_tables(spark, source), spec)
    return src.select(
        "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_date", "x_coord", "y_coord",
        placeholder_status(F.lit(False)).alias("status"), placeholder_status(F.lit(True)).alias("status_hidden"),
        F.lit("--").alias("converted_result_unit"), F.lit(True).alias("is_placeholder"),
    ).distinct()


def collapse_nd_samples(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    src = _nd_sources(_tables(spark, source), spec)
    return collapse(src, ["facility_id", "task_code", "sys_sample_code", "sys_loc_code", "status"])


def samples_without_detects(spark: SparkSession, source: str) -> DataFrame:
    return _placeholder_rows(_tables(spark, source)).select(
        "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_date", "x_coord", "y_coord", "status",
        "converted_result_unit", "is_placeholder",
    )


def append_placeholders(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    return _appended(t)


def _appended(t: T.Tables) -> DataFrame:
    ph = F.col("_ph")
    return R.detects_rows(t, spec_run(t, GW_VOLATILES)).select(
        "facility_id", "task_code", "sys_sample_code", "sys_loc_code", "sample_type_code", "slot", "chemical_name", "cas_rn",
        F.when(ph, F.lit("No Detections")).otherwise(F.col("result_label")).alias("result_label"), ph.alias("is_placeholder"),
    )


def detects_report_counts(spark: SparkSession, source: str) -> DataFrame:
    t = _tables(spark, source)
    ph = F.col("_ph")

    def rows(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    # Slots run from 1 in each label group, so the highest is the count of the largest group.
    return R.detects_rows(t, spec_run(t, GW_VOLATILES)).groupBy("facility_id").agg(
        rows(~ph).alias("detections"),
        rows(~ph & (F.col("exceed_flag") == "1")).alias("exceedances"),
        rows(~ph & F.col("action_level").isNull()).alias("without_level"),
        F.count_distinct(F.when(~ph, F.col("sys_sample_code"))).alias("samples_with_detections"),
        F.count_distinct(F.when(ph, F.col("sys_sample_code"))).alias("placeholder_samples"),
        F.greatest(F.max("slot"), F.lit(1)).alias("k"),
    )


def label_invariants(spark: SparkSession, source: str) -> DataFrame:
    """Violations of each law of the label tables, all 0; the run fails if any is found.

    The label rows are stored once and each law is counted from that copy.
    """
    t = _tables(spark, source)
    checkpoint_dir(spark)
    appended = _appended(t).checkpoint()
    long = appended.filter(~F.col("is_placeholder"))
    return checked_laws(label_law_violations(
        exceedances=_view_with_levels(t).select(detected().alias("detected"), exceeds(UNITS).alias("exceed_flag")),
        appended=appended,
        padded=_with_name_width(long).withColumn("padded_name", pad("chemical_name", "loc_width", 3)),
        long=long,
    ))


# ---------------------------------------------------------------- detects-and-non-detects pieces

GW_DETECTS_ONLY = GW_VOLATILES.with_(show_detects_only="y")


def sample_roster(spark: SparkSession, source: str, spec: ReportSpec = GW_DETECTS_ONLY) -> DataFrame:
    t = _tables(spark, source)
    return R.sample_roster(t, spec_run(t, spec))


def report_details(spark: SparkSession, source: str, spec: ReportSpec = GW_DETECTS_ONLY) -> DataFrame:
    t = _tables(spark, source)
    return R.report_details(t, spec_run(t, spec), spec.legacy).select(*R.DETAILS_COLUMNS)


def samples_missing_results(spark: SparkSession, source: str, spec: ReportSpec = GW_DETECTS_ONLY) -> DataFrame:
    """Roster samples without a row in the long table: those that a placeholder stands for."""
    t = _tables(spark, source)
    return R.samples_without_details(t, spec_run(t, spec))


def order_labels(spark: SparkSession, source: str, spec: ReportSpec = GW_DETECTS_ONLY) -> DataFrame:
    keys = ["facility_id", "sys_loc_code", "sample_date", "fraction", "sample_type_code", "sys_sample_code"]
    rows = report_details(spark, source, spec).select(*keys).distinct()
    return order_positions(rows, keys)


# ---------------------------------------------------------------- fraction and depth pieces

def fraction_long_results(spark: SparkSession, source: str, spec: ReportSpec = GW_PAHS_DISSOLVED) -> DataFrame:
    t = _tables(spark, source)
    long = R.fraction_long(t, spec_run(t, spec))
    return long.select(
        "facility_id", "subfacility_name", "task_code", "sys_sample_code", "sys_loc_code", "loc_name",
        "sample_type_code", "sample_date", "x_coord", "y_coord", "slot", "display_name", "cas_rn", "result_label",
        "converted_result", "action_level", "exceed_flag",
    )


DEPTH_COLUMNS = (
    "facility_id", "task_code", "sys_loc_code", "sample_type_code", "sample_date", "sample_depth", "x_coord",
    "y_coord", "slot", "chemical_name", "cas_rn", "result_label", "converted_result", "converted_result_unit",
    "action_level", "detected", "exceed_flag",
)


def depth_long_results(spark: SparkSession, source: str, spec: ReportSpec = AIR_BTEX) -> DataFrame:
    t = _tables(spark, source)
    return R.depth_long(t, spec_run(t, spec)).select(*DEPTH_COLUMNS)


def depth_count(spark: SparkSession, source: str, spec: ReportSpec = AIR_BTEX) -> DataFrame:
    long = depth_long_results(spark, source, spec)
    per = long.groupBy("facility_id", "sys_loc_code", "task_code", "sample_type_code", "sample_date").agg(
        F.count("sample_depth").alias("_n")
    )
    return per.groupBy("facility_id").agg(F.max("_n").cast("bigint").alias("depth_count"))


# ---------------------------------------------------------------- reports

SITE_VOLATILES = GW_VOLATILES.with_(facility=SITE)
SITE_PAHS = GW_PAHS_DISSOLVED.with_(facility=SITE)
SITE_AIR = AIR_BTEX.with_(facility=SITE)
SITE_VOLATILES_WITH_NDS = SITE_VOLATILES.with_(show_detects_only="n")


def detects_report(spark: SparkSession, source: str, spec: ReportSpec = SITE_VOLATILES) -> DataFrame:
    return R.detects_report(_report_tables(spark, source), spec)


def detects_report_legacy(spark: SparkSession, source: str, spec: ReportSpec = SITE_VOLATILES) -> DataFrame:
    return R.detects_report(_report_tables(spark, source), spec.with_(legacy=True))


def fraction_report(
    spark: SparkSession, source: str, spec: ReportSpec = SITE_PAHS, target: str | None = None,
    view: str | None = FRACTION_VIEW,
) -> DataFrame:
    """The fraction label table, stored for the mapping tool, which reads it as ``view`` (a rerun replaces it)."""
    wide = R.fraction_report(_report_tables(spark, source), spec)
    name = "fraction_report_legacy" if spec.legacy else "fraction_report"
    target = target or f"{output_root(spark)}/labels/{name}"
    if spec.legacy:
        return wide
    return store(wide, target, view)


def fraction_report_legacy(spark: SparkSession, source: str, spec: ReportSpec = SITE_PAHS) -> DataFrame:
    return fraction_report(spark, source, spec.with_(legacy=True))


def detects_nds_report(spark: SparkSession, source: str, spec: ReportSpec = SITE_VOLATILES_WITH_NDS) -> DataFrame:
    return R.detects_nds_report(_report_tables(spark, source), spec)[2]


def detects_nds_report_legacy(spark: SparkSession, source: str, spec: ReportSpec = SITE_VOLATILES) -> DataFrame:
    return R.detects_nds_report(_report_tables(spark, source), spec.with_(legacy=True))[2]


def depth_report(spark: SparkSession, source: str, spec: ReportSpec = SITE_AIR) -> DataFrame:
    return R.depth_report(_report_tables(spark, source), spec)


def depth_report_legacy(spark: SparkSession, source: str, spec: ReportSpec = SITE_AIR) -> DataFrame:
    return R.depth_report(_report_tables(spark, source), spec.with_(legacy=True))


def catalog_site_labels(
    spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES, schema: str = "site_labels", target: str | None = None
) -> DataFrame:
    """Every site's detects labels, made from stored tables.

    The base tables are stored once under ``target`` and become the catalog
    tables of ``schema``; a rerun points the catalog at its own copy. Each
    site's ``slots`` are as long as its highest slot.
    """
    folder = T.stage_tables(_tables(spark, source), target or f"{output_root(spark)}/site_tables")
    T.register_tables(spark, folder, schema)
    return R.site_labels(T.load_catalog(spark, schema), spec)


# ---------------------------------------------------------------- exceedances by location

def exceedance_changes(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    """Where an analyte newly reached its level, or no longer did, since the previous sampling day."""
    t = _tables(spark, source)
    return E.exceedance_changes(t, spec_run(t, spec))


def exceedance_points(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    """The map's point layer: each location's latest sampling day and what was found on it."""
    t = _tables(spark, source)
    return E.exceedance_points(t, spec_run(t, spec))


def nearest_exceedances(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES) -> DataFrame:
    """How far each location without an exceedance is from the nearest one of its site that has one."""
    t = _tables(spark, source)
    return E.nearest_exceedances(t, spec_run(t, spec))


# ---------------------------------------------------------------- statistics

def censored_statistics(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES, upper: float = 0.95) -> DataFrame:
    """Mean and upper percentile of each analyte at each location, with non-detects taken as "less than"."""
    t = _tables(spark, source)
    return ST.censored_statistics(t, spec_run(t, spec), upper)


def analyte_trends(
    spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES, least: int = 8, since: str = "1950-01-01"
) -> DataFrame:
    """Whether each analyte rises or falls at each location over the years, and how fast."""
    t = _tables(spark, source)
    return ST.analyte_trends(t, spec_run(t, spec), least, since)


def duplicate_agreement(spark: SparkSession, source: str, spec: ReportSpec = GW_VOLATILES, limit: float = 30.0) -> DataFrame:
    """How well field duplicates agree with the primary samples of their location and day."""
    t = _tables(spark, source)
    return ST.duplicate_agreement(t, spec_run(t, spec), limit)


# ---------------------------------------------------------------- request batch

def check_request_units(spark: SparkSession, source: str) -> DataFrame:
    """Each request's detections that no screening level can be compared with, and why."""
    from sitelabels.plans.request_checks import request_unit_gaps

    return request_unit_gaps(_tables(spark, source))


def requests_long_labels(spark: SparkSession, source: str) -> DataFrame:
    from sitelabels.plans.batch import requests_long_labels as batch_long

    return batch_long(_tables(spark, source))


def report_batch(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run every report request and store one label table per request."""
    from sitelabels.plans.batch import report_batch as run_batch

    target = target or f"{output_root(spark)}/labels/report_batch"
    return run_batch(_tables(spark, source), target)


def standing_reports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run the reports that sites order regularly and store one label table per standing request."""
    from sitelabels.plans.batch import report_batch as run_batch

    t = _tables(spark, source)
    return run_batch(t, target or f"{output_root(spark)}/labels/standing_reports", t.standing)
