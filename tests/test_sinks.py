"""Versioned label storage: reruns replace what readers see, a stopped write is never read."""

from __future__ import annotations

from pathlib import Path

import pytest

from sitelabels.plans import jobs
from sitelabels.sources.sinks import read_latest, read_latest_partitions, write_labels, write_partitioned


def test_rerun_replaces_and_stopped_write_is_ignored(spark, scratch):
    target = str(scratch / "sink_whole")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    assert sorted(tuple(r) for r in write_labels(first, target).collect()) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in write_labels(second, target).collect()] == [(3, "c")]
    # A write that stopped before committing: files but no _SUCCESS marker.
    stray = scratch / "sink_whole" / "run=99999999999999999999-stopped"
    spark.createDataFrame([(9, "z")], "id int, v string").write.parquet(str(stray))
    (stray / "_SUCCESS").unlink()
    assert [tuple(r) for r in read_latest(spark, target, first.schema).collect()] == [(3, "c")]


def test_view_shows_one_run_only(spark, scratch):
    target = str(scratch / "sink_view")
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], []):
        df = spark.createDataFrame(rows, "id int, v string")
        write_labels(df, target, view="default.map_labels")
        shown = spark.table("map_labels")
        assert shown.columns == ["id", "v"] and [tuple(r) for r in shown.orderBy("id").collect()] == rows


@pytest.mark.parametrize("job, view", [(jobs.write_labels, jobs.EXCEEDANCE_VIEW), (jobs.fraction_report, jobs.FRACTION_VIEW)])
def test_default_runs_replace_the_named_labels(spark, data_dir, scratch, job, view):
    for scale in ("sf0.01", "sf0.001"):
        stored = job(spark, str(data_dir / scale), target=str(scratch / view))
        shown = spark.table(view)
        assert shown.schema.names == stored.schema.names and shown.count() == stored.count() > 0
        assert shown.exceptAll(stored).count() == 0


def test_partitions_keep_their_latest_version(spark, scratch):
    target = str(scratch / "sink_parts")
    schema = "request_id long, v string"
    ids = lambda *x: spark.createDataFrame([(i,) for i in x], "request_id long")
    write_partitioned(spark.createDataFrame([(1, "old"), (2, "old"), (3, "old")], schema), target, ["request_id"], ids(1, 2, 3))
    # Request 3 runs again too, but has no rows any more.
    write_partitioned(spark.createDataFrame([(2, "new")], schema), target, ["request_id"], ids(2, 3))
    read = lambda: read_latest_partitions(spark, target, spark.createDataFrame([], schema).schema, ["request_id"])
    assert sorted((r.request_id, r.v) for r in read().collect()) == [(1, "old"), (2, "new")]
    # A run that stopped before its rows were complete has listed its requests only.
    ids(1).selectExpr("request_id", "'99999999999999999999-stopped' AS _run").write.mode("append").parquet(f"{target}/_covered")
    assert sorted((r.request_id, r.v) for r in read().collect()) == [(1, "old"), (2, "new")]
    # Once request 1 has run again, nothing needs the first version.
    write_partitioned(spark.createDataFrame([(1, "new")], schema), target, ["request_id"], ids(1))
    assert len({f.split("run=")[1].split("/")[0] for f in read().inputFiles() if "run=" in f}) == 2


def test_each_value_is_stored_in_one_file(spark, scratch):
    """Not in one file for each task that has rows of it."""
    target = str(scratch / "few-files")
    rows = spark.range(400).selectExpr("id % 5 AS request_id", "id AS n").repartition(8, "n")
    run = write_partitioned(rows, target, ["request_id"], covered=rows.select("request_id"))
    files = list(Path(target, f"run={run}").glob("request_id=*/part-*"))
    assert len(files) == 5 and spark.read.parquet(f"{target}/run={run}").count() == 400
