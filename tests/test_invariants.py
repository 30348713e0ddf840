"""Laws the label tables obey on the site tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitelabels.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return str(data_dir / request.param)


def test_label_laws_hold(spark, source):
    violations = jobs.label_invariants(spark, source)
    assert {r.check_name: r.violations for r in violations.collect()} == {
        "exceed_without_detect": 0, "sample_with_both": 0, "uneven_padding": 0, "slot_gaps": 0,
    }


def test_unpivot_recovers_long_rows(spark, source):
    keys = ["facility_id", "sys_sample_code", "slot"]
    back = Counter(tuple(r) for r in jobs.unpivot_labels(spark, source).select(*keys, "chem").collect())
    long = jobs.long_results(spark, source).filter(F.col("chemical_name").isNotNull())
    assert back == Counter(tuple(r) for r in long.select(*keys, "chemical_name").collect())


def test_output_does_not_depend_on_partitioning(spark, source):
    before = Counter(tuple(r) for r in jobs.long_results(spark, source).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = Counter(tuple(r) for r in jobs.long_results(spark, source).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_order_positions_are_a_permutation(spark, source):
    rows = jobs.order_labels(spark, source).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))


def test_write_labels_replaces_earlier_output(spark, source, scratch):
    target = str(scratch / "labels" / "again")
    first = jobs.write_labels(spark, source, target=target).count()
    second = jobs.write_labels(spark, source, target=target).count()
    assert first == second == jobs.sample_exceedances(spark, source).count()


def test_dimension_keys_report_only_repeats(spark, source):
    rows = jobs.check_dimension_keys(spark, source).collect()
    assert all(r.rows > 1 and 1 <= r.distinct_rows <= r.rows for r in rows)
