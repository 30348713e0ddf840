"""Exceedances by location and day: what changed between sampling days, the map's point layer, and the nearest exceedances.

All read the results once, reduce them to days before anything else is
joined, and compare a value with the lowest level of its analyte: a result
reaches any of its levels exactly when it reaches the lowest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.operators.joins import convert_units, coordinates_of_type
from sitelabels.operators.screening import exceeds
from sitelabels.plans.runs import Run, base_rows
from sitelabels.sources.sinks import checkpoint_dir
from sitelabels.sources.tables import Tables


def _screened(t: Tables, run: Run, how: str) -> DataFrame:
    """Reportable detections and non-detects with their location, calendar day and exceedance flag."""
    rows = base_rows(t, run, types=("N", "FD"), reportable_mode="exact", detects="both")
    rows = convert_units(rows.filter(F.col("sys_loc_code").isNotNull()), run.units, t.lookup("factors"))
    lowest = (
        run.levels.filter(F.col("action_level").isNotNull())
        .groupBy(F.col("param_code").alias("cas_rn")).agg(F.min("action_level").alias("action_level"))
    )
    return rows.join(lowest, "cas_rn", how).select(
        "facility_id", "sys_loc_code", "sys_sample_code", "cas_rn", F.to_date("sample_date").alias("day"), "detect_flag",
        "converted_result", "converted_result_unit", (exceeds(run.units) == F.lit("1")).alias("exceeds"),
    )


def exceedance_changes(t: Tables, run: Run) -> DataFrame:
    """Days on which an analyte newly reached its level at a location (``new``) or no longer did (``ended``).

    Only results that can be compared with a level count. The window holds
    the sampling days of one analyte at one location.
    """
    days = (
        _screened(t, run, "inner")
        .filter((F.col("converted_result_unit") == F.lit(run.units)) & F.col("converted_result").isNotNull())
        .groupBy("facility_id", "sys_loc_code", "cas_rn", "day").agg(F.max("exceeds").alias("exceeds"))
    )
    w = Window.partitionBy("facility_id", "sys_loc_code", "cas_rn").orderBy("day")
    before = days.withColumns({"previous_date": F.lag("day").over(w), "_before": F.lag("exceeds", 1, False).over(w)})
    return before.filter(F.col("exceeds") != F.col("_before")).select(
        "facility_id", "sys_loc_code", "cas_rn", F.col("day").alias("sample_date"), "previous_date",
        F.when(F.col("exceeds"), F.lit("new")).otherwise(F.lit("ended")).alias("change"),
    )


def exceedance_points(t: Tables, run: Run) -> DataFrame:
    """Each surveyed location's latest sampling day and its state on that day.

    Coordinates join one row per location, after the results are counted; a
    location with two surveys has two points.
    """
    hit = F.when(F.col("exceeds"), F.col("cas_rn"))
    found = F.when(F.col("detect_flag") == F.lit("Y"), F.col("cas_rn"))
    counts = ("samples", "detected", "exceeding")
    days = _screened(t, run, "left").groupBy("facility_id", "sys_loc_code", "day").agg(
        F.count_distinct("sys_sample_code").alias("samples"),
        F.count_distinct(found).alias("detected"),
        F.count_distinct(hit).alias("exceeding"),
    )
    latest = days.groupBy("facility_id", "sys_loc_code").agg(F.max(F.struct("day", *counts)).alias("_latest"))
    surveyed = coordinates_of_type(t.coordinate, run.coord).dropna(subset=["x_coord", "y_coord"]).distinct()
    status = F.when(F.col("exceeding") > 0, "exceedance").when(F.col("detected") > 0, "detection").otherwise("no detections")
    return (
        latest.join(surveyed, ["facility_id", "sys_loc_code"])
        .select("facility_id", "sys_loc_code", "x_coord", "y_coord", "_latest.*")
        .withColumnRenamed("day", "latest_date")
        .withColumn("status", status)
    )


#: Side of the smallest grid cells, in units of the coordinates, and how often it is doubled.
CELL, LEVELS = 64.0, 24


def _cells(points: DataFrame, level: Column, reach: int) -> DataFrame:
    """Each point once for every grid cell of ``level`` up to ``reach`` cells away."""
    steps = F.sequence(F.lit(-reach), F.lit(reach))
    side = F.lit(CELL) * F.pow(F.lit(2.0), F.col("level"))
    return (
        points.withColumn("level", level)
        .withColumn("cell_x", F.explode(F.transform(steps, lambda d: F.floor(F.col("x_coord") / side) + d)))
        .withColumn("cell_y", F.explode(F.transform(steps, lambda d: F.floor(F.col("y_coord") / side) + d)))
    )


def nearest_exceedances(t: Tables, run: Run) -> DataFrame:
    """For each location without an exceedance on its latest day, the nearest one of its site that has one.

    A grid is searched whose cells double in size from level to level. The first
    level with an exceedance in a neighbouring cell tells how far the nearest one
    can be: less than three cells. Only those cells are then compared, never all
    locations of a site. Locations of sites without exceedances have no nearest one.
    """
    points = exceedance_points(t, run)
    checkpoint_dir(points.sparkSession)
    points = points.checkpoint()  # one small row per location, read by each step below
    hit = F.col("status") == "exceedance"
    place, cell = ["facility_id", "sys_loc_code"], ["facility_id", "level", "cell_x", "cell_y"]
    clean, hits = points.filter(~hit), points.filter(hit)
    every_level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    placed = _cells(hits, every_level, 0)
    first = _cells(clean, every_level, 1).join(placed.select(*cell), cell, "left_semi").groupBy(*place).agg(F.min("level").alias("_first"))
    near = placed.select(*cell, F.col("sys_loc_code").alias("nearest_loc_code"), F.col("x_coord").alias("_x"), F.col("y_coord").alias("_y"))
    dx, dy = F.col("x_coord") - F.col("_x"), F.col("y_coord") - F.col("_y")
    nearest = (
        _cells(clean.join(first, place), F.col("_first"), 3).join(near, cell)
        .groupBy(*place).agg(F.min(F.struct(F.sqrt(dx * dx + dy * dy).alias("distance"), "nearest_loc_code")).alias("_nearest"))
    )
    return clean.select(*place, "latest_date", "status").distinct().join(nearest, place, "left").select(
        *place, "latest_date", "status", "_nearest.nearest_loc_code", "_nearest.distance"
    )
