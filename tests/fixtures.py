"""Small hand-built site tables for golden tests.

All rows are made up for the tests. The golden set is one site (47), one
event (T1), one method (M1) and three analytes in group G.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from sitelabels.sources.tables import SCHEMAS

D = Decimal


def _ts(y: int, m: int, d: int) -> dt.datetime:
    return dt.datetime(y, m, d)


def write_tables(spark: SparkSession, folder: Path, rows: dict[str, list[tuple]]) -> str:
    """Write each table's rows as Parquet with its declared schema; return the folder."""
    for name, schema in SCHEMAS.items():
        data = rows.get(name, [])
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))
    return str(folder)


BENZENE, TOLUENE, NAPHTHALENE = "71-43-2", "108-88-3", "91-20-3"


def golden_rows() -> dict[str, list[tuple]]:
    samples = [
        # sample_id, facility, code, location, task, type, matrix, date, start, end
        (1, 47, "S1", "MW-1", "T1", "N", "WG", _ts(2017, 1, 5), D("5"), D("10")),
        (2, 47, "S2", "MW-1", "T1", "FD", "WG", _ts(2017, 1, 5), D("5"), D("10")),
        (3, 47, "S3", "MW-2", "T1", "N", "WG", _ts(2016, 12, 20), D("5"), None),
        (4, 47, "S4", "MW-2", "T1", "FD", "WG", _ts(2016, 12, 20), D("5"), None),
        (5, 47, "S5", "MW-3", "T1", "N", "WG", _ts(2017, 1, 6), None, D("20")),
        (6, 47, "S6", "MW-1", "T1", "TB", "WG", _ts(2017, 1, 5), None, None),
    ]
    tests = [
        (11, 47, 1, "M1", "T", None), (21, 47, 2, "M1", "T", None), (31, 47, 3, "M1", "T", None),
        (41, 47, 4, "M1", "T", None), (51, 47, 5, "M1", "N", None), (61, 47, 6, "M1", "T", None),
    ]

    def res(test, cas, value, flag, qual, reportable="Yes", rtype="TRG"):
        return (test, 47, cas, D(value), "ug/l", flag, reportable, rtype, "Y", qual, None, None, D("0.1"), D("0.1"),
                D("1"), None)

    results = [
        res(11, BENZENE, "5", "Y", None), res(11, TOLUENE, "1200", "Y", "J+"), res(11, NAPHTHALENE, "0.5", "N", "U"),
        res(21, BENZENE, "4.9", "Y", None), res(31, BENZENE, "0.5", "N", "U"), res(41, BENZENE, "0.5", "N", "U"),
        res(51, NAPHTHALENE, "2", "Y", None), res(51, TOLUENE, "9", "Y", None, reportable="No"),
        res(51, BENZENE, "7", "Y", None, rtype="SUR"), res(61, BENZENE, "8", "Y", None),
    ]
    analytes = [(BENZENE, "Benzene", "VOC"), (TOLUENE, "Toluene", "VOC"), (NAPHTHALENE, "Naphthalene", "SVOC")]
    members = [("G", "M1", f, cas, None) for cas in (BENZENE, TOLUENE, NAPHTHALENE) for f in ("T", "D")]
    levels = [("SL", BENZENE, D("0.005"), "mg/l"), ("SL", TOLUENE, D("150"), "ug/l")]
    units = ["ng/l", "ug/l", "mg/l"]
    scale = {"ng/l": D("0.001"), "ug/l": D("1"), "mg/l": D("1000")}
    factors = [(a, b, scale[a] / scale[b]) for a in units for b in units]
    locations = [(47, f"MW-{n}", f"Well {n}", "A1", "MW") for n in (1, 2, 3)]
    coords = [(47, f"MW-{n}", "SP", float(100 * n), float(200 * n)) for n in (1, 2, 3)]
    areas = [(47, "A1", "North area")]
    return {
        "dt_sample": samples, "dt_test": tests, "dt_result": results, "rt_analyte": analytes,
        "method_group_members": members, "dt_action_level_parameter": levels, "unit_factors": factors,
        "dt_location": locations, "dt_coordinate": coords, "dt_subfacility": areas, "report_requests": [],
    }
