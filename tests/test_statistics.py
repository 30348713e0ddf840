"""Censored statistics, trends, distances and duplicate checks against worked and plain results. All measurements are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from sitelabels.plans import jobs
from sitelabels.plans.statistics import duplicated_samples
from sitelabels.spec import ReportSpec
from tests.fixtures import BENZENE, golden_rows, write_tables

SPEC = ReportSpec(group="G", units="ug/l", screening_level="SL", coord_type="SP")


def site(spark, folder, measured):
    """Tables with one benzene result for each (location, day, sample type, flag, value)."""
    rows = golden_rows() | {"dt_sample": [], "dt_test": [], "dt_result": []}
    for i, (place, day, kind, flag, value) in enumerate(measured, 1):
        date = dt.datetime(2017, 1, 1) + dt.timedelta(days=day)
        rows["dt_sample"].append((i, 47, f"S{i}", place, "T1", kind, "WG", date, None, None))
        rows["dt_test"].append((i, 47, i, "M1", "T", None))
        rows["dt_result"].append((i, 47, BENZENE, Decimal(str(value)), "ug/l", flag, "Yes", "TRG", "Y", None, None, None, None, None, None, None))
    return write_tables(spark, folder, rows)


def plain_statistics(results, upper=0.95):
    """Kaplan-Meier from its definition: the share of results up to each detected value."""
    share, mean, reached = 1.0, 0.0, None
    for value in sorted({v for f, v in results if f == "Y"}, reverse=True):
        at_risk = sum(v <= value for _, v in results)
        hits = sum(f == "Y" and v == value for f, v in results)
        if share >= upper - 1e-9:
            reached = value
        mean += value * share * hits / at_risk
        share *= 1 - hits / at_risk
    lowest = min(v for _, v in results)
    detected = any(f == "Y" for f, _ in results)
    return (mean + share * lowest if detected else None), (reached if share < upper - 1e-9 else None)


def test_statistics_equal_their_definition(spark, scratch):
    # Worked by hand: 4 is a quarter of all; below it <3, 2 and <1 leave half of three quarters to 2, and the rest to 1.
    known = [("MW-1", 0, "N", "Y", 4), ("MW-1", 1, "N", "N", 3), ("MW-1", 2, "N", "Y", 2), ("MW-1", 3, "N", "N", 1), ("MW-1", 3, "FD", "Y", 99)]
    rng = random.Random(30)
    other = [(f"MW-{rng.choice([2, 3])}", i, "N", rng.choice("YNN"), rng.choice([1, 2.5, 2.5, 7, 40, rng.randint(1, 99)])) for i in range(120)]
    never = [("MW-4", i, "N", "N", i + 1) for i in range(3)]
    found = {r.sys_loc_code: r for r in jobs.censored_statistics(spark, site(spark, scratch / "censored", known + other + never), SPEC).collect()}
    assert found["MW-1"].mean == pytest.approx(4 * 0.25 + 2 * 0.375 + 1 * 0.375) and found["MW-1"].upper_value == 4
    places = defaultdict(list)
    for place, _, kind, flag, value in known + other + never:
        if kind == "N":
            places[place].append((flag, value))
    assert set(found) == set(places)
    for place, results in places.items():
        mean, upper = plain_statistics(results)
        r = found[place]
        assert (r.results, r.detections) == (len(results), sum(f == "Y" for f, _ in results))
        assert r.mean == (mean if mean is None else pytest.approx(mean))
        assert (None if r.upper_value is None else float(r.upper_value)) == upper


def test_duplicates_are_compared_by_day(spark, scratch):
    measured = [
        ("MW-1", 0, "N", "Y", 10), ("MW-1", 0, "FD", "Y", 12), ("MW-1", 0, "FD", "N", 50),  # a limit is no detection
        ("MW-1", 1, "N", "Y", 10), ("MW-1", 1, "FD", "Y", 30), ("MW-1", 2, "N", "N", 1), ("MW-1", 2, "FD", "Y", 2),
        ("MW-2", 2, "N", "N", 1), ("MW-2", 2, "FD", "N", 1), ("MW-2", 3, "FD", "Y", 5), ("MW-3", 3, "N", "Y", 5),
    ]
    rows = jobs.duplicate_agreement(spark, site(spark, scratch / "duplicates", measured), SPEC).collect()
    found = {(r.sys_loc_code, r.sample_date.day - 1): (r.agreement, r.difference_percent) for r in rows}
    assert found == {
        ("MW-1", 0): ("close", pytest.approx(200 / 11)), ("MW-1", 1): ("apart", 100.0), ("MW-1", 2): ("one detected", None),
        ("MW-2", 2): ("none detected", None),
    }


def test_only_duplicated_days_meet_their_results(spark):
    days = [(1, "A", 1, "N"), (2, "A", 1, "FD"), (3, "A", 2, "N"), (4, "B", 1, "FD"), (5, "B", None, "N"), (6, "B", None, "FD"),
            (7, None, 1, "N"), (8, None, 1, "FD"), (9, "A", 1, "TB"), (10, "A", 1, None)]
    rows = [(i, 47, place, day and dt.datetime(2017, 1, day, i), kind) for i, place, day, kind in days]  # made up for the test
    samples = spark.createDataFrame(rows, "sample_id long, facility_id int, sys_loc_code string, sample_date timestamp_ntz, sample_type_code string")
    kept = duplicated_samples(samples)
    assert {r.sample_id for r in kept.collect()} == {1, 2, 5, 6} and kept.columns == samples.columns


def test_trends_by_quarter(spark, scratch):
    quarters = [i * 91 + 20 for i in range(8)]
    measured = [("MW-1", day, "N", "Y", i + 1) for i, day in enumerate(quarters)]  # every pair rises
    measured += [("MW-1", quarters[3] + 1, "N", "Y", 2), ("MW-1", quarters[0], "FD", "Y", 99)]  # neither is the quarter's highest
    measured += [("MW-2", day, "N", "N" if i < 4 else "Y", 2 if i < 4 else 5) for i, day in enumerate(quarters)]
    measured += [("MW-3", day, "N", "N", i + 1) for i, day in enumerate(quarters)]  # never detected
    measured += [("MW-4", day, "N", "Y", i + 1) for i, day in enumerate(quarters[:7])]  # too short
    found = {r.sys_loc_code: r for r in jobs.analyte_trends(spark, site(spark, scratch / "trends", measured), SPEC).collect()}
    assert set(found) == {"MW-1", "MW-2", "MW-3"}
    one, two, three = (found[f"MW-{i}"] for i in (1, 2, 3))
    assert (one.quarters, one.detections, one.score, one.slope_per_year, one.trend) == (8, 8, 28, 4.0, "rising")
    assert one.z == pytest.approx(27 / (8 * 7 * 21 / 18) ** 0.5)
    # Four equal quarters before and after: 16 rising pairs, and two ties of four.
    assert (two.detections, two.score, two.trend) == (4, 16, "rising")
    assert two.z == pytest.approx(15 / ((8 * 7 * 21 - 2 * 4 * 3 * 13) / 18) ** 0.5)
    assert (three.detections, three.score, three.z, three.trend) == (0, 0, 0.0, "steady")


def test_nearest_exceedance_equals_all_distances(spark, scratch):
    rng = random.Random(7)
    rows = golden_rows() | {t: [] for t in ("dt_sample", "dt_test", "dt_result", "dt_location", "dt_coordinate")}
    spots = {}
    for i in range(1, 161):
        facility = rng.choice([47, 48, 49])
        reach = rng.choice([10, 1_000, 1_000_000])  # close together, and very far apart
        x, y = (float(rng.randint(-reach, reach)) for _ in range(2))
        over = facility != 49 and rng.random() < 0.2
        spots[facility, f"P{i}"] = (x, y, over)
        rows["dt_coordinate"].append((facility, f"P{i}", "SP", x, y))
        rows["dt_location"].append((facility, f"P{i}", None, None, "MW"))
        rows["dt_sample"].append((i, facility, f"S{i}", f"P{i}", "T1", "N", "WG", dt.datetime(2017, 1, 1), None, None))
        rows["dt_test"].append((i, facility, i, "M1", "T", None))
        rows["dt_result"].append((i, facility, BENZENE, Decimal(9 if over else 1), "ug/l", "Y", "Yes", "TRG", "Y", None, None, None, None, None, None, None))
    found = jobs.nearest_exceedances(spark, write_tables(spark, scratch / "nearest", rows), SPEC.with_(facility=None)).collect()
    assert len(found) == sum(not over for *_, over in spots.values())
    for r in found:
        x, y, _ = spots[r.facility_id, r.sys_loc_code]
        others = [(((x - a) ** 2 + (y - b) ** 2) ** 0.5, code) for (f, code), (a, b, over) in spots.items() if over and f == r.facility_id]
        assert (r.distance, r.nearest_loc_code) == (min(others) if others else (None, None))
