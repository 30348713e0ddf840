"""Reports give the same labels from raw files, a folder of stored tables and catalog tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitelabels.plans import jobs
from sitelabels.sources import tables as T


def bag(df) -> Counter:
    return Counter(map(str, df.collect()))


@pytest.fixture(scope="module")
def raw(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, raw, scratch):
    target = str(scratch / "stored-tables")
    T.register_tables(spark, T.stage_tables(T.open_tables(spark, raw), target), "stored_site")
    return target


def test_all_sources_give_the_same_rows(spark, raw, stored):
    want = bag(jobs.append_placeholders(spark, raw))
    assert want
    assert bag(jobs.append_placeholders(spark, stored)) == want
    assert bag(jobs.append_placeholders(spark, "stored_site")) == want


def test_stored_tables_prune_to_the_site_and_push_code_filters(spark, stored):
    plan = jobs.long_results(spark, stored, jobs.SITE_VOLATILES)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "result_value" in line)
    assert "facility_id" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "EqualTo(result_type_code,TRG)" in scan


def test_site_labels_equal_the_single_report_and_survive_a_rerun(spark, raw, scratch):
    first = jobs.catalog_site_labels(spark, raw, schema="rerun_site", target=str(scratch / "site-tables"))
    want = bag(first)
    again = jobs.catalog_site_labels(spark, raw, schema="rerun_site", target=str(scratch / "site-tables"))
    assert bag(again) == want
    wide = jobs.detects_report(spark, raw)
    k = sum(1 for c in wide.columns if c.startswith("Chem_"))
    site = again.filter(F.col("facility_id") == jobs.SITE)
    assert {len(r.slots) for r in site.collect()} == {k}
    header = again.columns[:-1]
    cells = [F.col("slots")[i][f] for i in range(k) for f in ("chem", "result_label", "result_value")]
    flat = [f"{c}_{i + 1}" for i in range(k) for c in ("Chem", "Result_Label", "Result_Value")]
    got = Counter(tuple(r) for r in site.select(*header, *cells).collect())
    assert got == Counter(tuple(r) for r in wide.select(*header, *flat).collect())


def test_a_catalog_table_that_owns_its_files_is_left_alone(spark, stored, scratch):
    spark.sql(f"CREATE SCHEMA owned_site LOCATION '{scratch}/owned'")
    spark.range(1).write.saveAsTable("owned_site.dt_result")
    folder = f"{stored}/run={T.complete_runs(spark, stored)[-1]}"
    with pytest.raises(ValueError, match="owns its files"):
        T.register_tables(spark, folder, "owned_site")
    assert spark.table("owned_site.dt_result").count() == 1
