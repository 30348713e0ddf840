"""Checks of report requests against the data, run before any report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.codes import fold_fraction
from sitelabels.operators.joins import join_sample_results
from sitelabels.operators.selection import reportable
from sitelabels.plans.batch import listed_events, request_members, requests
from sitelabels.sources.tables import Tables


def _detection_kinds(t: Tables) -> DataFrame:
    """How many reportable detections each site, event, method, fraction, analyte and unit has.

    A small table whatever the number of requests: results are counted once
    and never copied to the requests that want them.
    """
    r = t.result.filter((F.col("result_type_code") == "TRG") & (F.col("detect_flag") == "Y") & reportable("starts"))
    s = t.sample.filter(F.col("sample_type_code").isin("N", "FD") & F.col("task_code").isNotNull())
    return join_sample_results(t, r, None, s).groupBy(
        "facility_id", "task_code", "analytic_method", fold_fraction("fraction").alias("fraction"), "cas_rn", "result_unit"
    ).agg(F.count(F.lit(1)).alias("_n"))


def request_unit_gaps(t: Tables) -> DataFrame:
    """Detections of each request that cannot be compared with a screening level, and why.

    ``reason`` is ``result unit`` (no factor from the result's unit to the
    requested one), ``no level`` or ``level unit`` (no factor from the
    level's unit). ``detections`` counts pairs of a detection and a level.
    Requests of both tables are checked; an id in both is checked as two.
    """
    listed = [
        requests(t, rows).withColumn("request_id", F.struct(F.lit(i).alias("listing"), F.col("request_id").alias("id")))
        for i, rows in enumerate((t.requests, t.standing)) if rows is not None
    ]
    rq = listed[0].unionByName(listed[1]) if len(listed) == 2 else listed[0]
    kinds = _detection_kinds(t)
    every = rq.filter(F.col("task_codes").isNull() & (F.col("report_kind") == "fraction")).select("request_id", "facility_id")
    # One join for both: a request of all events has no event of its own.
    events = listed_events(rq).unionByName(every.withColumn("task_code", F.lit(None).cast("string")))
    events = events.withColumnRenamed("task_code", "_event")
    rows = kinds.join(events, "facility_id").filter(F.col("_event").isNull() | (F.col("_event") == F.col("task_code")))
    members = request_members(t, rq).select("request_id", "analytic_method", "fraction", "cas_rn").distinct()
    rows = rows.join(members, ["request_id", "analytic_method", "fraction", "cas_rn"], "left_semi")
    rows = rows.join(rq.select("request_id", "_units", "_level_set"), "request_id")
    levels = t.lookup("levels").select(
        F.col("action_level_code").alias("_level_set"), F.col("param_code").alias("cas_rn"), "action_level",
        F.col("unit").alias("level_unit"),
    )
    rows = rows.join(levels, ["_level_set", "cas_rn"], "left")
    for unit, known in (("result_unit", "_result_known"), ("level_unit", "_level_known")):
        factors = t.lookup("factors").select(
            F.col("from_unit").alias(unit), F.col("to_unit").alias("_units"), F.lit(True).alias(known)
        ).distinct()
        rows = rows.join(factors, [unit, "_units"], "left")
    reason = (
        F.when(F.col("_result_known").isNull(), "result unit")
        .when(F.col("action_level").isNull(), "no level")
        .when(F.col("_level_known").isNull(), "level unit")
    )
    return (
        rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .groupBy(F.col("request_id.id").alias("request_id"), "cas_rn", "result_unit", "level_unit", "reason")
        .agg(F.sum("_n").alias("detections"))
    )
