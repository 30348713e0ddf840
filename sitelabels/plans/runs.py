"""Run parameters as data, and the candidate result rows of a report.

A run is one report's parameters. For a single report they are Python
values and fold into constant filters. For a batch of report requests they
are columns: the events, group members and screening levels of every
request become small keyed tables, and ``request_id`` joins every key, so
all requests run in one distributed job rather than a driver loop.

Whatever a row takes from its location is joined to the samples, before the
results: a location with very many results then never gathers them in one
task, and each join moves one row per sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from sitelabels.functions.codes import fold_fraction
from sitelabels.functions.text import date_text, with_result_label
from sitelabels.operators.joins import (
    attach_coordinates,
    attach_location,
    convert_units,
    join_sample_results,
    tests_with_samples,
)
from sitelabels.operators.screening import attach_screening_levels, detected, exceeds, screening_levels
from sitelabels.operators.selection import (
    DETECT_MODES,
    filter_facility,
    filter_sample_types,
    fraction_kept,
    group_member_filter,
    join_method_group,
    list_filter,
    reportable,
    resolve_method_group,
)
from sitelabels.sources.tables import Tables
from sitelabels.spec import ReportSpec


@dataclass
class Run:
    """Parameters of one report, or of many keyed by ``scope``.

    ``events`` is a filter on the samples' events, or a table of each
    request's events. ``level_keys`` are the columns, besides the analyte, that
    ``levels`` are joined by. ``stored`` holds the joined rows of the run's
    requests if they were stored before (:func:`store_rows`).
    """

    scope: tuple[str, ...]
    events: DataFrame | Column
    members: DataFrame
    levels: DataFrame
    units: str | Column
    coord: str | Column
    group_name: Column
    dissolved: bool | Column
    detects_only: bool | Column
    hide_unvalidated: bool | Column
    facility: int | None = None
    settings: DataFrame | None = None
    kind: Column | None = None
    legacy_levels: bool = False
    level_keys: tuple[str, ...] = ()
    stored: DataFrame | None = None

    @property
    def keys(self) -> list[str]:
        return [*self.scope, "facility_id"]


def spec_run(t: Tables, spec: ReportSpec, convert_levels: bool = True) -> Run:
    members = resolve_method_group(t.lookup("members"), t.lookup("analyte"), spec.group, spec.params)
    levels = screening_levels(t.lookup("levels"), t.lookup("factors"), spec.screening_level, spec.units, convert_levels)
    return Run(
        scope=(),
        events=F.col("task_code").isNotNull() if spec.tasks is None else list_filter("task_code", spec.tasks),
        members=members,
        levels=levels,
        units=spec.unit,
        coord=spec.coord_code,
        group_name=F.lit(spec.group),
        dissolved=spec.dissolved,
        detects_only=spec.detects_only,
        hide_unvalidated=spec.hide_unvalidated,
        facility=spec.facility,
    )


def _param(value: bool | Column) -> Column:
    return F.lit(value) if isinstance(value, bool) else value


def detect_filter(mode: str | None, run: Run) -> Column | None:
    """Row filter of a detect mode; ``by_run`` follows the run's detects-only switch."""
    if mode is None:
        return None
    if mode == "by_run":
        only = _param(run.detects_only)
        flag = F.col("detect_flag")
        return F.coalesce(F.when(only, flag == F.lit("Y")).otherwise(flag.isin("Y", "N")), F.lit(False))
    return F.coalesce(F.col("detect_flag").isin(list(DETECT_MODES[mode])), F.lit(False))


def locate_samples(t: Tables, run: Run, s: DataFrame, coords: str) -> DataFrame:
    """Samples with their location's name, area and coordinates.

    A request chooses its own coordinate type later (:func:`choose_survey`),
    so samples of a batch carry the surveys of their location.
    """
    s = attach_location(s, t.location)
    if not run.scope:
        return attach_coordinates(s, t.coordinate, run.coord, coords)
    surveys = t.coordinate.groupBy("facility_id", "sys_loc_code").agg(
        F.collect_list(F.struct("coord_type_code", "x_coord", "y_coord")).alias("_surveys")
    )
    return s.join(surveys, ["facility_id", "sys_loc_code"], "inner" if coords == "inner" else "left")


def choose_survey(rows: DataFrame, coord: Column, coords: str) -> DataFrame:
    """One row per survey of the wanted type; ``left`` keeps rows without one."""
    spread = F.explode if coords == "inner" else F.explode_outer
    chosen = F.filter("_surveys", lambda c: c["coord_type_code"] == coord)
    return rows.withColumn("_survey", spread(chosen)).withColumns(
        {c: F.col("_survey")[c] for c in ("x_coord", "y_coord")}
    ).drop("_survey", "_surveys")


#: What a test's rows keep of each result.
RESULT_PARTS = (
    "cas_rn", "result_value", "result_unit", "detect_flag", "reportable_result", "validated_yn",
    "reporting_qualifier", "interpreted_qualifiers",
)

#: What a request calls a result's analyte.
NAME_PARTS = ("chemical_name", "grp_name", "parameter")


def tests_with_results(t: Tables, result: DataFrame, test: DataFrame, sample: DataFrame) -> DataFrame:
    """One row per test with its sample, and its results in ``_results``."""
    results = result.groupBy("facility_id", "test_id").agg(F.collect_list(F.struct(*RESULT_PARTS)).alias("_results"))
    return results.join(tests_with_samples(t, test, sample), ["facility_id", "test_id"])


def join_wanted(tests: DataFrame, run: Run, analytes: DataFrame) -> DataFrame:
    """Each test once per request that wants its event and any of its analytes, with the wanted results.

    A result comes once for each name that the request's group has for it.
    Names come with the request's analytes, so results need not carry them until
    here. The request's settings come along.
    """
    keys = [*run.scope, "analytic_method", "_folded_fraction"]
    members = (
        run.members.withColumn("_folded_fraction", F.col("fraction")).select(*keys, "cas_rn", "grp_name", "parameter").distinct()
        .join(analytes.select("cas_rn", "chemical_name"), "cas_rn")
        .groupBy(*keys, "cas_rn").agg(F.collect_list(F.struct(*NAME_PARTS)).alias("_names"))
        .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("cas_rn", "_names"))).alias("_members"))
    )
    wanted = run.events.select(*run.scope, "facility_id", "task_code").join(run.settings, list(run.scope))
    rows = tests.withColumn("_folded_fraction", fold_fraction("fraction")).join(
        wanted.join(members, list(run.scope)), ["facility_id", "task_code", "analytic_method", "_folded_fraction"]
    )

    def named(r: Column) -> Column:
        parts = [r[c].alias(c) for c in RESULT_PARTS]
        names = F.try_element_at("_members", r["cas_rn"])
        return F.transform(names, lambda n: F.struct(*parts, *[n[c].alias(c) for c in NAME_PARTS]))

    found = F.filter("_results", lambda r: F.map_contains_key("_members", r["cas_rn"]))
    rows = rows.withColumn("_results", F.flatten(F.transform(found, named)))
    return rows.filter(F.size("_results") > 0).drop("_members", "_folded_fraction")


def store_rows(t: Tables, run: Run, types: Sequence[str], folder: str) -> Run:
    """The run with its joined rows stored at ``folder``, from where each report kind picks its own.

    The facts are then read and joined once for all kinds of requests. There is
    one row per request and test, with the wanted results and their group alias,
    the request's settings and the surveys of its coordinate type. Rows lie in
    one partition for each ``report_kind``.
    """
    rows = base_rows(t, run, types=types, reportable_mode="starts", detects=None, with_alias=True, coords="every")
    rows = rows.withColumn("_surveys", F.filter("_surveys", lambda c: c["coord_type_code"] == run.coord))
    rows.write.partitionBy("report_kind").parquet(folder, compression="zstd")
    return replace(run, stored=rows.sparkSession.read.schema(rows.schema).parquet(folder))


def without_repeated_nds(results: str, kind: DataType) -> Column:
    """The detections of a test, and one blank non-detect for each validation state it has.

    That is all a placeholder needs to know of non-detects.
    """
    def blank(r: Column) -> Column:
        kept = ("detect_flag", "reportable_result", "validated_yn")
        return F.struct(*[r[f].alias(f) if f in kept else F.lit(None).alias(f) for f in kind.elementType.names])

    nds = F.transform(F.filter(results, lambda r: r["detect_flag"] == "N"), blank).cast(kind)
    return F.concat(F.filter(results, lambda r: r["detect_flag"] == "Y"), F.array_distinct(nds))


def pick_rows(
    run: Run, types: Sequence[str], reportable_mode: str, detects: str | None, fraction: bool, coords: str | None,
    by_sample: bool,
) -> DataFrame:
    """The stored rows that :func:`base_rows` would read from the facts, spread to one row per result."""
    rows = filter_sample_types(run.stored, types)
    if fraction:
        rows = rows.filter(fraction_kept(run.dissolved))
    if coords:
        rows = choose_survey(rows, run.coord, coords)
    rows = rows.withColumn("_results", F.filter("_results", lambda r: reportable(reportable_mode, r["reportable_result"])))
    if detects == "both":
        rows = rows.withColumn("_results", without_repeated_nds("_results", run.stored.schema["_results"].dataType))
    if by_sample:
        rows = rows.repartition(*run.keys, "sys_sample_code")
    rows = rows.select("*", F.inline("_results")).drop("_results")
    return rows.filter(detect_filter(detects, run)) if detects else rows


def base_rows(
    t: Tables,
    run: Run,
    *,
    types: Sequence[str],
    reportable_mode: str,
    detects: str | None,
    fraction: bool = False,
    with_alias: bool = False,
    coords: str | None = None,
    by_sample: bool = False,
) -> DataFrame:
    """Joined sample/test/result/analyte rows of the run's events and analyte group.

    Filters on result and sample columns are written once here and pushed
    by the optimizer below the fact joins; the analyte pre-filter shrinks
    the result side before its shuffle. ``coords`` adds the location's name,
    area and coordinates: ``left`` keeps samples without coordinates and
    ``inner`` drops them.

    For a batch this gives what :func:`store_rows` stores, one row per request
    and test (``coords`` is ``every``, as each request chooses its survey later),
    or, once that is stored, one row per result. ``by_sample`` then moves a
    request's rows of one sample together while their results are still inside.
    """
    if run.stored is not None:
        return pick_rows(run, types, reportable_mode, detects, fraction, coords, by_sample)
    r = t.result.filter(
        (F.col("result_type_code") == F.lit("TRG")) & reportable(reportable_mode)
    )
    if detects in DETECT_MODES:
        r = r.filter(detect_filter(detects, run))
    wanted = run.members.select("cas_rn").distinct()
    # However many requests there are, they want each analyte once: results need not gather by analyte to meet them.
    r = r.join(F.broadcast(wanted) if run.scope else wanted, "cas_rn", "left_semi")
    s = filter_sample_types(t.sample, types)
    te = t.test
    if run.facility is not None:
        r, te, s = (filter_facility(x, run.facility) for x in (r, te, s))
    if run.scope:
        s = s.join(run.events.select("facility_id", "task_code").distinct(), ["facility_id", "task_code"], "left_semi")
    else:
        s = s.filter(run.events)
    if coords:
        s = locate_samples(t, run, s, coords)
    if run.scope:
        return join_wanted(tests_with_results(t, r, te, s), run, t.lookup("analyte"))
    rows = join_sample_results(t, r, te, s)
    if with_alias:
        rows = join_method_group(rows, run.members)
    else:
        rows = group_member_filter(rows, run.members)
    if detects == "by_run":
        rows = rows.filter(detect_filter(detects, run))
    if fraction:
        rows = rows.filter(fraction_kept(run.dissolved))
    return rows


def view_rows(t: Tables, run: Run, rows: DataFrame, check_unit: bool = True) -> DataFrame:
    """Located rows with converted values, screening levels and label text."""
    v = convert_units(rows, run.units, t.lookup("factors"))
    v = attach_screening_levels(v, run.levels, run.level_keys)
    exceed = exceeds(run.units) if check_unit else _legacy_exceeds()
    v = v.withColumns(
        {"detected": detected(), "exceed_flag": exceed, "sample_date_text": date_text("sample_date")}
    )
    return with_result_label(v, "converted_result")


def _legacy_exceeds() -> Column:
    hit = (F.col("detect_flag") == F.lit("Y")) & (F.col("converted_result") >= F.col("action_level"))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("1")).otherwise(F.lit("0"))
