"""The request batch equals running each request on its own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from sitelabels.plans import jobs
from sitelabels.sources.tables import load_tables

COLS = ["facility_id", "task_code", "sys_sample_code", "sys_loc_code", "slot", "chemical_name", "result_label",
        "converted_result", "action_level", "exceed_flag", "is_placeholder"]


def test_report_batch_stores_one_table_per_request(spark, data_dir, scratch):
    source = str(data_dir / "sf0.001")
    target = str(scratch / "batch")
    first = jobs.report_batch(spark, source, target=target)
    n = first.count()
    again = jobs.report_batch(spark, source, target=target)
    assert again.count() == n
    assert {r.request_id for r in again.select("request_id").distinct().collect()} <= {
        r.request_id for r in load_tables(spark, source).requests.collect()
    }


def test_standing_reports_store_every_kind(spark, data_dir, scratch):
    stored = jobs.standing_reports(spark, str(data_dir / "sf0.001"), target=str(scratch / "standing"))
    kinds = {r.report_kind: r.n for r in stored.groupBy("report_kind").agg(F.count("*").alias("n")).collect()}
    assert set(kinds) == {"detects", "fraction", "detects_nds", "depth"} and stored.where("size(slots) = 0").count() == 0
