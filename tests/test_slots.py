"""Slots of analyte names, on rows made up for the tests."""

from __future__ import annotations

from sitelabels.operators.slots import distinct_names, rank_depth_slots


def test_depth_slots_of_many_names(spark):
    """200 names take several numbers of 64 bits; letter case, repeats and missing names or places stay apart or together."""
    analytes = spark.createDataFrame([(f"Name {i:03}",) for i in range(200)] + [("NAME 007",), (None,)], "chemical_name string")
    found = [("A", f"Name {i:03}") for i in range(0, 200, 3)] + [("A", "Name 063"), ("A", None), (None, "NAME 007"), (None, "Name 007"), (None, "Name 199")]
    rows = spark.createDataFrame(found, "place string, chemical_name string")
    names = distinct_names(rows, ["place"], analytes)
    slots = {(r.place, r.chemical_name): r.slot for r in rank_depth_slots(names, ["place"], names=names).collect()}
    expected = {("A", None): 1, (None, "name 007"): 1, (None, "name 199"): 2}
    expected |= {("A", f"name {i:03}"): at for at, i in enumerate(range(0, 200, 3), 2)}
    assert slots == expected and names.count() == len(expected)
