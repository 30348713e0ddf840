"""Physical plans: built-in expressions only, no all-pairs joins, filters at the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitelabels.plans import jobs
from sitelabels.plans.reports import detects_pass
from sitelabels.plans.runs import spec_run
from sitelabels.sources.tables import load_tables
from sitelabels.spec import GW_VOLATILES

JOBS = ["long_results", "report_details", "depth_long_results", "fraction_long_results", "pivot_slots",
        "detects_report_counts", "order_labels", "requests_long_labels"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_all_pairs(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_site_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(jobs.filter_facility(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(facility_id), EqualTo(facility_id,47)" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.filter_target_results(spark, str(data_dir / "sf0.001")))
    assert "result_comment" not in plan and "dilution_factor" not in plan


@pytest.mark.parametrize("name", ["append_placeholders", "report_details", "detects_report_counts", "samples_missing_results"])
def test_results_are_read_once(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("dt_result.parquet") == 1


@pytest.mark.parametrize("name", ["attach_location_width", "pad_columns", "mark_exceedances"])
def test_widths_come_from_the_stored_rows(spark, data_dir, name):
    """The results are read when the rows are stored, and not again for the widths."""
    plan = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    assert "dt_result.parquet" not in plan


def test_results_never_shuffle_by_location(spark, data_dir):
    """Without broadcasts, only tables without results gather by location."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.append_placeholders(spark, str(data_dir / "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = plan.splitlines()
    gathered = 0
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning(facility_id" not in line or "sys_loc_code" not in line:
            continue
        gathered += 1
        depth = line.index("Exchange")
        for inner in lines[i + 1:]:
            if len(inner) - len(inner.lstrip(" :+-")) <= depth:
                break
            assert not ("FileScan" in inner and "result_value" in inner), line
    assert gathered


def steps_above(plan: str, table: str) -> list[str]:
    """The steps that rows of a scanned table pass through, from the scan upwards."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if "FileScan" in line and table in line)
    depth, above = len(lines[at]), []
    for line in reversed(lines[: at + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth = indent
            above.append(line)
    return above[1:]


@pytest.mark.parametrize("name", ["join_sample_results"])
def test_results_are_shuffled_once_and_not_sorted_for_their_tests(spark, data_dir, name):
    above = steps_above(plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001"))), "dt_result")
    joined = next(i for i, line in enumerate(above) if "ShuffledHashJoin" in line)
    assert sum("Exchange hashpartitioning" in line for line in above[:joined]) == 1
    assert not any("SortMergeJoin" in line or "Sort [" in line for line in above)


@pytest.mark.parametrize("name", ["rank_depth_slots", "duplicate_agreement", "analyte_trends", "append_placeholders"])
def test_results_are_not_sorted_for_their_tests(spark, data_dir, name):
    """A task then needs memory for its tests only."""
    above = steps_above(plan_of(getattr(jobs, name)(spark, str(data_dir / "sf0.001"))), "dt_result")
    joined = next(i for i, line in enumerate(above) if "ShuffledHashJoin" in line)
    assert not any("SortMergeJoin" in line or "Sort [" in line for line in above[:joined])


def test_names_of_a_depth_are_gathered_as_bits(spark, data_dir):
    """Results pass through one aggregation, without their names as keys, before they leave their tests' tasks."""
    plan = plan_of(jobs.rank_depth_slots(spark, str(data_dir / "sf0.001")))
    assert plan.count("dt_result.parquet") == 1
    first = next(line for line in steps_above(plan, "dt_result") if "HashAggregate" in line)
    assert "bit_or" in first and "chemical_name" not in first


def test_trends_keep_short_numbers(spark, data_dir):
    """A task keeps a row for nearly every result, so their highest values are doubles and not long decimals."""
    above = steps_above(plan_of(jobs.analyte_trends(spark, str(data_dir / "sf0.001"))), "dt_result")
    first = next(line for line in above if "HashAggregate" in line)
    assert first.count("as double") >= 2


def test_non_detects_are_shuffled_blank(spark, data_dir):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    rows = detects_pass(t, spec_run(t, GW_VOLATILES)).groupBy("detect_flag").agg(
        F.count("*").alias("rows"), F.count("result_label").alias("labels"), F.count("chemical_name").alias("names")
    )
    found = {r.detect_flag: r for r in rows.collect()}
    assert found["N"].rows > 0 and (found["N"].labels, found["N"].names) == (0, 0)
    assert found["Y"].names == found["Y"].rows > 0
