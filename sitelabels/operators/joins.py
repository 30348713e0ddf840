"""Joins of the fact tables and their dimensions.

Tests take their samples first, so the results, by far the largest table,
are shuffled once, by test. The tests then become a hash table in each task:
results are not sorted, and a task needs memory for its tests only. The fixed-size lookups (analytes, unit factors,
group members, screening levels) are broadcast after their size check in
:meth:`Tables.lookup`. Location-level dimensions grow with the data and are
never hinted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.codes import norm_text, norm_unit
from sitelabels.functions.text import cut
from sitelabels.sources.tables import Tables

SAMPLE_RESULT_COLUMNS = (
    "facility_id", "sample_id", "test_id", "sys_sample_code", "sys_loc_code", "task_code", "sample_type_code",
    "matrix_code", "sample_date", "start_depth", "end_depth", "analytic_method", "fraction", "cas_rn",
    "chemical_name", "result_value", "result_unit", "detect_flag", "reportable_result", "result_type_code",
    "validated_yn", "reporting_qualifier", "interpreted_qualifiers",
)

VIEW_COLUMNS = (
    "facility_id", "sample_id", "test_id", "subfacility_code", "task_code", "sys_sample_code", "sys_loc_code",
    "loc_name", "sample_type_code", "sample_date", "start_depth", "end_depth", "x_coord", "y_coord",
    "analytic_method", "fraction", "cas_rn", "chemical_name", "converted_result", "converted_result_unit",
    "detect_flag", "reportable_result", "result_type_code", "validated_yn", "reporting_qualifier",
    "interpreted_qualifiers",
)

#: What samples may bring along from their location.
LOCATION_COLUMNS = ("loc_name", "subfacility_code", "x_coord", "y_coord", "_surveys")

MEASURE = "decimal(38,12)"


def tests_with_samples(t: Tables, test: DataFrame | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Tests with the columns of their samples, and with what :data:`LOCATION_COLUMNS` those carry.

    Marked to be the hashed side of a join with results.
    """
    te = (test if test is not None else t.test).select(
        "facility_id", "test_id", "sample_id", "analytic_method", "fraction"
    )
    s = sample if sample is not None else t.sample
    s = s.select(
        "facility_id", "sample_id", "sys_sample_code", "sys_loc_code", "task_code", "sample_type_code",
        "matrix_code", "sample_date", "start_depth", "end_depth", *(c for c in LOCATION_COLUMNS if c in s.columns),
    )
    return te.join(s, ["facility_id", "sample_id"]).hint("shuffle_hash")


def join_sample_results(
    t: Tables,
    result: DataFrame | None = None,
    test: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """One row per result with its test, sample and analyte (inner joins).

    Pre-filtered ``result``/``test``/``sample`` frames may be passed so the
    filters run before the shuffles; what :data:`LOCATION_COLUMNS` the samples
    carry is kept.
    """
    r = result if result is not None else t.result
    tests = tests_with_samples(t, test, sample)
    located = [c for c in LOCATION_COLUMNS if c in tests.columns]
    analytes = t.lookup("analyte").select("cas_rn", "chemical_name")
    joined = r.join(tests, ["facility_id", "test_id"]).join(analytes, "cas_rn")
    return joined.select(*SAMPLE_RESULT_COLUMNS, *located)


def convert_units(
    df: DataFrame,
    target: str | Column,
    factors: DataFrame,
    value: str = "result_value",
    unit: str = "result_unit",
    out_value: str = "converted_result",
    out_unit: str = "converted_result_unit",
    flag: str | None = None,
) -> DataFrame:
    """Convert ``value`` to the target unit where a factor exists.

    ``value * factor`` exactly, as ``decimal(38,12)``; without a factor the
    value and its unit stay as they are. ``target`` is a unit name, or a
    column holding each row's target unit.
    """
    f = factors.select(F.col("from_unit").alias("_from"), F.col("to_unit").alias("_to"), F.col("factor").alias("_factor"))
    if isinstance(target, str):
        tgt = norm_unit(target)
        f = f.filter(F.col("_to") == F.lit(tgt)).drop("_to").distinct()
        joined = df.join(f, df[unit] == f["_from"], "left")
        target_col = F.lit(tgt)
    else:
        f = f.distinct()
        joined = df.join(f, (df[unit] == f["_from"]) & (target == f["_to"]), "left")
        target_col = target
    has = F.col("_factor").isNotNull()
    out = joined.withColumns(
        {
            out_value: F.when(has, F.col(value) * F.col("_factor")).otherwise(F.col(value)).cast(MEASURE),
            out_unit: F.when(has, target_col).otherwise(F.col(unit)),
        }
    )
    if flag:
        out = out.withColumn(flag, has)
    return out.drop("_from", "_to", "_factor")


def coordinates_of_type(coords: DataFrame, coord_type: str) -> DataFrame:
    return coords.filter(F.col("coord_type_code") == F.lit(norm_text(coord_type))).select(
        "facility_id", "sys_loc_code", "x_coord", "y_coord"
    )


def attach_coordinates(df: DataFrame, coords: DataFrame, coord_type: str, how: str = "left") -> DataFrame:
    """Attach ``x_coord``/``y_coord`` of one coordinate type.

    ``inner`` drops rows whose location lacks that type; a location with
    several rows of the type repeats the row once per coordinate row.
    """
    return df.join(coordinates_of_type(coords, coord_type), ["facility_id", "sys_loc_code"], how)


def attach_location(df: DataFrame, location: DataFrame) -> DataFrame:
    """Attach ``loc_name`` and ``subfacility_code`` of each row's location (left join)."""
    loc = location.select("facility_id", "sys_loc_code", "loc_name", "subfacility_code")
    return df.join(loc, ["facility_id", "sys_loc_code"], "left")


def results_view(
    t: Tables,
    units: str,
    coord_type: str,
) -> DataFrame:
    """One flat row per result with location, chosen coordinates and converted value.

    Locations and coordinates join the samples, so results never gather by location.
    """
    samples = attach_coordinates(attach_location(t.sample, t.location), t.coordinate, coord_type, "left")
    rows = convert_units(join_sample_results(t, sample=samples), units, t.lookup("factors"))
    return rows.select(*VIEW_COLUMNS)


def attach_subfacility(locations: DataFrame, subfacility: DataFrame) -> DataFrame:
    """Each location with its area name; ``loc_name`` cut to 30 characters."""
    sub = subfacility.select("facility_id", "subfacility_code", "subfacility_name").distinct()
    return (
        locations.select("facility_id", "sys_loc_code", "subfacility_code", "loc_name")
        .join(sub, ["facility_id", "subfacility_code"], "left")
        .select("facility_id", "sys_loc_code", "subfacility_code", "subfacility_name", cut("loc_name").alias("loc_name"))
    )
