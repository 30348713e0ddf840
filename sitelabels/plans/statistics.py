"""Statistics of results in which non-detects only say "less than": location averages, trends and duplicate checks.

All read the results once and reduce them to one row per value, day or quarter before
anything is ordered, so a location that is sampled very often stays small.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.operators.joins import convert_units
from sitelabels.plans.runs import Run, base_rows
from sitelabels.sources.tables import Tables


def _comparable(t: Tables, run: Run, types: tuple[str, ...]) -> DataFrame:
    """Reportable detections and non-detects at known locations, with a value in the run's unit."""
    rows = base_rows(t, run, types=types, reportable_mode="exact", detects="both")
    rows = convert_units(rows.filter(F.col("sys_loc_code").isNotNull()), run.units, t.lookup("factors"))
    return rows.filter((F.col("converted_result_unit") == F.lit(run.units)) & F.col("converted_result").isNotNull())


def censored_statistics(t: Tables, run: Run, upper: float) -> DataFrame:
    """Kaplan-Meier mean and percentile of each analyte at each location, from primary samples.

    A non-detect counts as some value up to its reporting limit. What lies below
    the lowest detection takes the lowest value or limit there is. ``upper_value``
    is null if so many results are non-detects that the percentile is one of
    them, and ``mean`` is null without any detection.
    """
    place = ["facility_id", "sys_loc_code", "cas_rn"]
    value = F.col("converted_result")
    values = _comparable(t, run, ("N",)).groupBy(*place, "converted_result").agg(
        F.count("*").alias("n"), F.count_if(F.col("detect_flag") == "Y").alias("detected")
    )
    up_to_here = Window.partitionBy(*place).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.partitionBy(*place).orderBy(value).rowsBetween(1, Window.unboundedFollowing)
    at_risk = values.withColumn("at_risk", F.sum("n").over(up_to_here))
    # The share of results up to each value, and what its own detections add to it. Only the lowest value can
    # have no others below it, and its logarithm is never used.
    others = F.when(F.col("at_risk") > F.col("detected"), F.log(1 - F.col("detected") / F.col("at_risk")))
    shares = at_risk.withColumn("_log", others).withColumn("share", F.exp(F.coalesce(F.sum("_log").over(above), F.lit(0.0))))
    step = F.col("share") * F.col("detected") / F.col("at_risk")
    found = F.col("detected") > 0
    reached = F.when(found & (F.col("share") >= upper - 1e-9), value)
    number = value.cast("double")
    return (
        shares.withColumn("step", step).groupBy(*place)
        .agg(
            F.sum("n").alias("results"), F.sum("detected").alias("detections"),
            F.sum(number * F.col("step")).alias("_seen"), (1 - F.sum("step")).alias("_below"), F.min(number).alias("_lowest"),
            F.min(reached).alias("_reached"), F.max(F.when(found, value)).alias("highest"),
        )
        .select(
            *place, "results", "detections",
            F.when(F.col("detections") > 0, F.col("_seen") + F.col("_below") * F.col("_lowest")).alias("mean"),
            F.when(F.col("_below") < upper - 1e-9, F.col("_reached")).alias("upper_value"), "highest",
        )
    )


def analyte_trends(t: Tables, run: Run, least: int, since: str) -> DataFrame:
    """Mann-Kendall test and Theil-Sen slope of each analyte at each location, from primary samples.

    A quarter counts with its highest detection. Quarters without one are equal
    to each other and lower than any detection; in the slope they stand at half
    their highest reporting limit. Series of fewer than ``least`` quarters are left
    out, and so are dates before ``since``, which only fill in for unknown ones.
    ``trend`` is ``rising`` or ``falling`` where chance explains at most one in
    twenty such series, else ``steady``.
    """
    place = ["facility_id", "sys_loc_code", "cas_rn"]
    hit, limit, value = F.col("_hit"), F.col("_limit"), F.col("converted_result").cast("double")
    quarters = (
        _comparable(t, run, ("N",)).filter(F.col("sample_date") >= F.lit(since).cast("timestamp_ntz"))
        .groupBy(*place, (F.year("sample_date") * 4 + F.quarter("sample_date")).alias("quarter"))
        .agg(F.max(F.when(F.col("detect_flag") == "Y", value)).alias("_hit"), F.max(value).alias("_limit"))
    )
    point = F.struct("quarter", F.coalesce(hit, F.lit(float("-inf"))).alias("rank"), F.coalesce(hit, limit / 2).alias("value"))
    series = quarters.groupBy(*place).agg(
        F.count("*").alias("quarters"), F.count("_hit").alias("detections"), F.sort_array(F.collect_list(point)).alias("_points")
    ).filter(F.col("quarters") >= least)

    # A series has four points a year at most, however many results there are, so its pairs stay few.
    def to_later(a: Column, place_of_a: Column) -> Column:
        return F.transform(F.slice("_points", place_of_a + 2, F.size("_points")), lambda b: F.struct(
            ((b["rank"] > a["rank"]).cast("int") - (b["rank"] < a["rank"]).cast("int")).alias("step"),
            ((b["value"] - a["value"]) * 4 / (b["quarter"] - a["quarter"])).alias("slope"),
        ))

    def equals(a: Column) -> Column:
        return F.size(F.filter("_points", lambda b: b["rank"] == a["rank"]))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("long"), lambda so_far, x: so_far + x)

    n, slopes = F.col("quarters"), F.col("_slopes")
    middle = [F.get(slopes, F.floor((F.size(slopes) - odd) / 2).cast("int")) for odd in (1, 0)]
    spread = (n * (n - 1) * (2 * n + 5) - F.col("_ties")) / 18
    return (
        series.withColumn("_pairs", F.flatten(F.transform("_points", to_later)))
        .withColumns({
            "score": total(F.col("_pairs.step")), "_slopes": F.array_sort(F.col("_pairs.slope")),
            "_ties": total(F.transform(F.transform("_points", equals), lambda c: (c - 1) * (2 * c + 5))),
        })
        .withColumn("z", F.when(spread > 0, (F.col("score") - F.signum("score")) / F.sqrt(spread)).otherwise(0.0))
        .select(
            *place, "quarters", "detections", "score", "z", ((middle[0] + middle[1]) / 2).alias("slope_per_year"),
            F.when(F.col("z") > 1.96, "rising").when(F.col("z") < -1.96, "falling").otherwise("steady").alias("trend"),
        )
    )


def duplicated_samples(samples: DataFrame) -> DataFrame:
    """Samples of the days on which a location has both a primary sample and a field duplicate."""
    day = Window.partitionBy("facility_id", "sys_loc_code", F.to_date("sample_date"))
    kinds = {f"_{kind}": F.max(F.col("sample_type_code") == kind).over(day) for kind in ("N", "FD")}
    located = samples.filter(F.col("sys_loc_code").isNotNull() & F.col("sample_type_code").isin("N", "FD"))
    return located.withColumns(kinds).filter("_N and _FD").drop(*kinds)


def duplicate_agreement(t: Tables, run: Run, limit: float) -> DataFrame:
    """Field duplicates against the primary samples of the same location, day, fraction and analyte.

    The highest detection of each side is compared. ``difference_percent`` is
    their distance in percent of their mean size; ``agreement`` is ``close`` up to
    ``limit``, ``apart`` beyond it, ``one detected`` or ``none detected``. Days
    without a duplicate leave before samples meet their results.
    """
    def side(kind: str, column: Column) -> Column:
        return F.when(F.col("sample_type_code") == kind, column)

    hit = F.when(F.col("detect_flag") == "Y", F.col("converted_result"))
    pairs = (
        _comparable(replace(t, sample=duplicated_samples(t.sample)), run, ("N", "FD"))
        .groupBy("facility_id", "sys_loc_code", F.to_date("sample_date").alias("sample_date"), "cas_rn", "fraction")
        .agg(
            F.max(side("N", hit)).alias("primary_result"), F.max(side("FD", hit)).alias("duplicate_result"),
            F.count(side("N", F.lit(1))).alias("_primary"), F.count(side("FD", F.lit(1))).alias("_duplicate"),
        )
        .filter((F.col("_primary") > 0) & (F.col("_duplicate") > 0)).drop("_primary", "_duplicate")
    )
    a, b = F.col("primary_result").cast("double"), F.col("duplicate_result").cast("double")
    apart = F.when(a == b, F.lit(0.0)).otherwise(F.abs(a - b) * 200 / (F.abs(a) + F.abs(b)))
    agreement = (
        F.when(F.col("difference_percent") <= limit, "close").when(F.col("difference_percent") > limit, "apart")
        .when(a.isNull() & b.isNull(), "none detected").otherwise("one detected")
    )
    return pairs.withColumn("difference_percent", apart).withColumn("agreement", agreement)
