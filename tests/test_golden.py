"""The four reports on a ten-result site, checked against hand-worked labels."""

from __future__ import annotations

import pytest

from sitelabels.plans import reports as R
from sitelabels.sources.tables import load_tables
from sitelabels.spec import ReportSpec
from tests.fixtures import golden_rows, write_tables

SPEC = ReportSpec(group="G", units="ug/l", screening_level="SL", coord_type="SP", facility=47, tasks="T1")
EMPTY = ("", "", "", "", "", "")


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = write_tables(spark, scratch / "golden", golden_rows())
    return load_tables(spark, folder)


def slots(row, k, legacy=False):
    sep = "_ " if legacy else "_"
    out = []
    for i in range(1, k + 1):
        out.append((row[f"Chem_{i}"], row[f"Result_Label_{i}"], row[f"Result_Value{sep}{i}"],
                    row[f"Screening_Level{sep}{i}"], row[f"Detect_Flag_{i}"], row[f"Exceed_Flag_{i}"]))
    return out


def by_sample(df):
    return {r["sys_sample_code"]: r for r in df.collect()}


def k_of(df):
    return sum(1 for c in df.columns if c.startswith("Chem_"))


def test_detects_report(tables):
    wide = R.detects_report(tables, SPEC)
    assert k_of(wide) == 2
    rows = by_sample(wide)
    assert set(rows) == {"S1", "S2", "S3", "S5"}
    assert slots(rows["S1"], 2) == [
        ("Benzene   ", "<bol>5</bol>", "5", "5", "1", "1"),
        ("Toluene   ", "<bol>1,200 J</bol>", "1200", "150", "1", "1"),
    ]
    assert slots(rows["S2"], 2) == [("Benzene   ", "4.9", "4.9", "5", "1", "0"), EMPTY]
    assert slots(rows["S3"], 2) == [("No Detections", "--", "", "", "", "")] * 2
    assert slots(rows["S5"], 2) == [("Naphthalene   ", "2", "2", "NL", "1", "0"), EMPTY]
    assert rows["S2"]["sample_type_code"] == "(dup)" and rows["S1"]["sample_type_code"] == "primary"
    assert rows["S3"]["Units"] == "--" and rows["S1"]["Units"] == "ug/l"
    assert rows["S1"]["sample_date"] == "01/05/2017"
    assert (rows["S1"]["x_coord"], rows["S1"]["y_coord"]) == (100.0, 200.0)


def test_fraction_report_total(tables):
    wide = R.fraction_report(tables, SPEC.with_(t_or_d="T"))
    rows = by_sample(wide)
    assert set(rows) == {"S1", "S2", "S3", "S5"}
    assert rows["S1"]["Result_Label_1"] == "<bol>5      </bol>"
    assert rows["S2"]["Exceed_Flag_1"] == "0"
    assert rows["S3"]["Chem_1"] == "All ND   "
    assert rows["S1"]["subfacility_name"] == "North area" and rows["S1"]["location_name"] == "Well 1"


def test_fraction_report_legacy_levels(tables):
    rows = by_sample(R.fraction_report(tables, SPEC.with_(t_or_d="T", legacy=True)))
    # The old report compared ug/l results with the stored 0.005 mg/l level.
    assert rows["S2"]["Exceed_Flag_1"] == "1"
    assert rows["S2"]["Screening_Level_ 1"] == "0.005"


def test_fraction_report_dissolved(tables):
    assert R.fraction_report(tables, SPEC.with_(t_or_d="D")).count() == 0
    legacy = by_sample(R.fraction_report(tables, SPEC.with_(t_or_d="D", legacy=True)))
    assert set(legacy) == {"S1", "S3"}
    assert {r["Chem_1"] for r in legacy.values()} == {"All ND   "}


def test_detects_nds_report_detects_only(tables):
    roster, long, wide = R.detects_nds_report(tables, SPEC)
    assert roster.count() == 5
    rows = by_sample(wide)
    assert k_of(wide) == 2 and len(rows) == 5
    assert rows["S3"]["Chem_1"] == "No Detections" and rows["S4"]["Chem_2"] == "No Detections"
    assert rows["S5"]["Total_or_Dissolved"] == "N"
    assert long.filter("is_placeholder").count() == 2


def test_detects_nds_report_with_nds(tables):
    _, long, wide = R.detects_nds_report(tables, SPEC.with_(show_detects_only="n"))
    rows = by_sample(wide)
    assert k_of(wide) == 3 and len(rows) == 5
    assert rows["S1"]["Chem_2"].rstrip() == "Naphthalene"
    assert rows["S1"]["Result_Label_2"].rstrip() == "< 0.5 U"
    assert long.filter("is_placeholder").count() == 0


def test_detects_nds_report_legacy_merges_placeholders(tables):
    _, _, wide = R.detects_nds_report(tables, SPEC.with_(legacy=True))
    assert wide.count() == 4


def test_depth_report(tables):
    wide = R.depth_report(tables, SPEC)
    assert k_of(wide) == 3
    depths = sorted(r["sample_depth"] for r in wide.collect())
    assert depths == ["20", "5", "5", "5-10", "5-10"]
