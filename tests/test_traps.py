"""Regression tests for the old system's pitfalls: the fixed answer and, where
kept, the old answer under ``legacy``. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from sitelabels.plans import reports as R
from sitelabels.sources.tables import load_tables
from sitelabels.spec import ReportSpec
from tests.fixtures import BENZENE, NAPHTHALENE, TOLUENE, golden_rows, write_tables

SPEC = ReportSpec(group="G", units="ug/l", screening_level="SL", coord_type="SP", facility=47, tasks="T1")


def sample(sid, code, loc, date, stype="N", start=None, end=None, task="T1"):
    return (sid, 47, code, loc, task, stype, "WG", date, start, end)


def result(test, cas, value, flag="Y", unit="ug/l", qual=None, reportable="Yes"):
    return (test, 47, cas, D(value), unit, flag, reportable, "TRG", "Y", qual, None, None, D("0.1"), D("0.1"), D("1"), None)


def site(spark, scratch, name, samples, tests, results, **extra):
    rows = golden_rows()
    rows.update({"dt_sample": samples, "dt_test": tests, "dt_result": results})
    rows.update(extra)
    return load_tables(spark, write_tables(spark, scratch / name, rows))


def k_of(df):
    return sum(1 for c in df.columns if c.startswith("Chem_"))


JAN, DEC = dt.datetime(2017, 1, 5), dt.datetime(2016, 12, 20)


def test_depth_slots_across_dates_and_legacy_drop(spark, scratch):
    t = site(
        spark, scratch, "depth_dates",
        [sample(1, "S1", "MW-1", DEC, start=D("5"), end=D("10")), sample(2, "S2", "MW-1", JAN, start=D("5"), end=D("10"))],
        [(11, 47, 1, "M1", "T", None), (21, 47, 2, "M1", "T", None)],
        [result(11, BENZENE, "1"), result(11, NAPHTHALENE, "2"), result(21, TOLUENE, "3")],
    )
    wide = R.depth_report(t, SPEC)
    assert k_of(wide) == 3
    jan = [r for r in wide.collect() if r["sample_date"] == "01/05/2017"][0]
    assert jan["Chem_3"].rstrip() == "Toluene" and jan["Chem_1"] == ""
    legacy = R.depth_report(t, SPEC.with_(legacy=True))
    assert k_of(legacy) == 2
    jan = [r for r in legacy.collect() if r["sample_date"] == "01/05/2017"][0]
    assert jan["Chem_1"] == "" and jan["Chem_2"] == ""


def test_labels_sorted_by_real_date(spark, scratch):
    t = site(
        spark, scratch, "two_years",
        [sample(1, "S1", "MW-1", JAN), sample(2, "S2", "MW-1", DEC)],
        [(11, 47, 1, "M1", "T", None), (21, 47, 2, "M1", "T", None)],
        [result(11, BENZENE, "1"), result(21, BENZENE, "2")],
    )
    default = [r["sample_date"] for r in R.fraction_report(t, SPEC).collect()]
    assert default == ["12/20/2016", "01/05/2017"]
    legacy = [r["sample_date"] for r in R.fraction_report(t, SPEC.with_(legacy=True)).collect()]
    assert legacy == ["01/05/2017", "12/20/2016"]


def test_empty_input_has_one_slot(spark, scratch):
    t = site(spark, scratch, "empty", [], [], [])
    wide = R.detects_report(t, SPEC)
    assert wide.count() == 0 and k_of(wide) == 1


def test_repeated_analyte_takes_consecutive_slots(spark, scratch):
    t = site(
        spark, scratch, "repeat",
        [sample(1, "S1", "MW-1", JAN, start=D("5"))],
        [(11, 47, 1, "M1", "T", None), (12, 47, 1, "M1", "T", None)],
        [result(11, BENZENE, "3"), result(12, BENZENE, "1"), result(12, BENZENE, "2", flag="N")],
    )
    row = R.detects_report(t, SPEC).first()
    assert (row["Result_Value_1"], row["Result_Value_2"]) == ("1", "3")
    depth = R.depth_report(t, SPEC).first()
    # One slot for the analyte on one label row: the detection with the highest value.
    assert k_of(R.depth_report(t, SPEC)) == 1 and depth["Result_Value_1"] == "3"


def test_mixed_units_split_rows(spark, scratch):
    t = site(
        spark, scratch, "units",
        [sample(1, "S1", "MW-1", JAN)],
        [(11, 47, 1, "M1", "T", None)],
        [result(11, BENZENE, "1"), result(11, TOLUENE, "2", unit="ppbv")],
    )
    rows = {r["Units"]: r for r in R.detects_report(t, SPEC).collect()}
    assert set(rows) == {"ug/l", "ppbv"}
    assert rows["ppbv"]["Chem_1"] == "" and rows["ppbv"]["Chem_2"].rstrip() == "Toluene"
    assert rows["ppbv"]["Exceed_Flag_2"] == "0"


def test_alias_shown_but_sorted_by_stored_name(spark, scratch):
    members = [("G", "M1", f, cas, "ZZZ benzene" if cas == BENZENE else None)
               for cas in (BENZENE, TOLUENE, NAPHTHALENE) for f in ("T", "D")]
    t = site(
        spark, scratch, "alias",
        [sample(1, "S1", "MW-1", JAN)],
        [(11, 47, 1, "M1", "T", None)],
        [result(11, BENZENE, "1"), result(11, TOLUENE, "2")],
        method_group_members=members,
    )
    row = R.fraction_report(t, SPEC).first()
    assert row["Chem_1"].rstrip() == "ZZZ benzene" and row["Chem_2"].rstrip() == "Toluene"


def test_long_sample_codes(spark, scratch):
    code = "S" * 40
    t = site(
        spark, scratch, "long_code",
        [sample(1, code, "MW-1", JAN)],
        [(11, 47, 1, "M1", "T", None)],
        [result(11, BENZENE, "1")],
    )
    assert R.detects_report(t, SPEC).first()["sys_sample_code"] == code
    legacy = R.detects_report(t, SPEC.with_(legacy=True))
    assert legacy.columns[3] == "sample_loc_code"
    assert legacy.first()[3] == "S" * 30


def test_lower_case_codes_give_the_same_labels(spark, scratch):
    rows = golden_rows()
    rows["dt_sample"] = [
        (s[0], s[1], s[2].lower(), s[3].lower() + " ", s[4].lower(), s[5].lower() + " ", s[6], s[7], s[8], s[9])
        for s in rows["dt_sample"]
    ]
    rows["dt_test"] = [(x[0], x[1], x[2], x[3].lower(), x[4].lower(), x[5]) for x in rows["dt_test"]]
    rows["dt_result"] = [r[:4] + (r[4].upper(), r[5].lower(), r[6].upper() + " ", r[7].lower()) + r[8:]
                         for r in rows["dt_result"]]
    t = load_tables(spark, write_tables(spark, scratch / "lower", rows))
    golden = load_tables(spark, write_tables(spark, scratch / "golden_again", golden_rows()))
    spec = SPEC.with_(tasks="t1")
    got = sorted(tuple(r) for r in R.detects_report(t, spec).drop("sys_sample_code").collect())
    want = sorted(tuple(r) for r in R.detects_report(golden, SPEC).drop("sys_sample_code").collect())
    assert got == want


def test_location_without_coordinates(spark, scratch):
    t = site(
        spark, scratch, "no_coords",
        [sample(1, "S1", "MW-9", JAN)],
        [(11, 47, 1, "M1", "T", None)],
        [result(11, BENZENE, "1")],
    )
    row = R.detects_report(t, SPEC).first()
    assert row["x_coord"] is None and row["Chem_1"].rstrip() == "Benzene"
    assert R.detects_nds_report(t, SPEC)[2].count() == 0


def test_null_field_rule(spark, scratch):
    nul = (11, 47, BENZENE, None, "ug/l", "Y", "Yes", "TRG", "Y", None, None, None, D("0.1"), D("0.1"), D("1"), None)
    t = site(
        spark, scratch, "null_value",
        [sample(1, "S1", "MW-1", JAN), sample(2, "S2", "MW-2", JAN)],
        [(11, 47, 1, "M1", "T", None), (21, 47, 2, "M1", "T", None)],
        [nul, result(11, TOLUENE, "2"), (21,) + nul[1:]],
    )
    rows = {r["sys_sample_code"]: r for r in R.detects_report(t, SPEC).collect()}
    assert rows["S1"]["Result_Value_1"] == "" and rows["S2"]["Result_Value_1"] is None


def test_max_slots_guard(spark, scratch):
    t = load_tables(spark, write_tables(spark, scratch / "guard", golden_rows()))
    assert k_of(R.detects_report(t, SPEC.with_(max_slots=4))) == 4
    with pytest.raises(Exception):
        R.detects_report(t, SPEC.with_(max_slots=1)).collect()


def test_hundred_analytes_number_past_98(spark, scratch):
    analytes = [(f"C-{i:03d}", f"Chem {i:03d}", "VOC") for i in range(100)]
    members = [("G", "M1", "T", a[0], None) for a in analytes]
    t = site(
        spark, scratch, "hundred",
        [sample(1, "S1", "MW-1", JAN)],
        [(11, 47, 1, "M1", "T", None)],
        [result(11, a[0], "1") for a in analytes],
        rt_analyte=analytes, method_group_members=members,
    )
    wide = R.detects_report(t, SPEC)
    assert k_of(wide) == 100 and wide.first()["Chem_100"].rstrip() == "Chem 099"


def test_old_layout_keeps_samples_that_begin_alike_apart(spark, scratch):
    codes = ["S" * 30 + end for end in "AB"]
    t = site(
        spark, scratch, "same_prefix",
        [sample(1, codes[0], "MW-1", JAN), sample(2, codes[1], "MW-1", JAN)],
        [(11, 47, 1, "M1", "T", None), (12, 47, 2, "M1", "T", None)],
        [result(11, BENZENE, "1"), result(12, TOLUENE, "2")],
    )
    legacy = R.detects_report(t, SPEC.with_(legacy=True))
    stored = str(scratch / "old_layout")
    legacy.write.parquet(stored)
    rows = spark.read.parquet(stored).collect()
    assert [r["sample_loc_code"] for r in rows] == ["S" * 30] * 2
    assert sorted(r["Chem_1"].rstrip() for r in rows) == ["Benzene", "Toluene"]


def test_two_visits_on_one_day_are_one_label_row(spark, scratch):
    t = site(
        spark, scratch, "two_visits",
        [sample(1, "S1", "MW-1", JAN), sample(2, "S1", "MW-1", JAN + dt.timedelta(hours=3))],
        [(11, 47, 1, "M1", "T", None), (12, 47, 2, "M1", "T", None)],
        [result(11, BENZENE, "1"), result(12, TOLUENE, "2")],
    )
    row, = R.detects_report(t, SPEC).collect()
    assert [row["Chem_1"].rstrip(), row["Chem_2"].rstrip()] == ["Benzene", "Toluene"]
