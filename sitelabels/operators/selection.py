"""Filters and parameter resolution: sites, sample types, events, analyte groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelabels.functions.codes import fold_fraction, norm_text, parse_list, split_list

RESULT_TYPES_KEPT = ("TRG",)
SAMPLE_TYPES = ("N", "FD")
PLACEHOLDER_TYPES = ("N",)


def filter_facility(df: DataFrame, facility: int | Sequence[int] | None) -> DataFrame:
    """Keep one site's rows (or several sites'); ``None`` keeps all."""
    if facility is None:
        return df
    if isinstance(facility, int):
        return df.filter(F.col("facility_id") == F.lit(facility))
    return df.filter(F.col("facility_id").isin(list(facility)))


def filter_sample_types(df: DataFrame, types: Sequence[str] = SAMPLE_TYPES) -> DataFrame:
    """Keep normal samples and field duplicates (or the given normalised types)."""
    return df.filter(F.col("sample_type_code").isin(list(types)))


def placeholder_eligible(c: str | Column = "sample_type_code") -> Column:
    """Only normal samples receive a no-detection placeholder."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(list(PLACEHOLDER_TYPES)), F.lit(False))


def reportable(mode: str = "exact", c: str | Column = "reportable_result") -> Column:
    """``exact``: the flag is exactly ``YES``; ``starts``: it starts with ``Y``."""
    flag = F.col(c) if isinstance(c, str) else c
    if mode == "exact":
        return F.coalesce(flag == F.lit("YES"), F.lit(False))
    if mode == "starts":
        return F.coalesce(flag.startswith("Y"), F.lit(False))
    raise ValueError(f"unknown reportable mode {mode!r}")


def filter_target_results(df: DataFrame) -> DataFrame:
    """Keep target analytes; drop surrogates, internal standards and TICs."""
    return df.filter(F.col("result_type_code").isin(list(RESULT_TYPES_KEPT)))


DETECT_MODES = {"detects": ("Y",), "nds": ("N",), "both": ("Y", "N")}


def detect_mode(mode: str, c: str = "detect_flag") -> Column:
    """Membership of a detect mode: ``detects``, ``nds`` or ``both`` (Y or N only)."""
    return F.coalesce(F.col(c).isin(list(DETECT_MODES[mode])), F.lit(False))


def fraction_kept(dissolved: bool | Column, c: str = "fraction") -> Column:
    """Total (``T`` or not-applicable ``N``) or dissolved rows of a fraction report."""
    folded = fold_fraction(c)
    if isinstance(dissolved, bool):
        return F.coalesce(folded == F.lit("D" if dissolved else "T"), F.lit(False))
    return F.coalesce(folded == F.when(dissolved, F.lit("D")).otherwise(F.lit("T")), F.lit(False))


def list_filter(c: str | Column, values: str | None) -> Column:
    """Membership in a pipe-delimited list; a NULL list keeps nothing."""
    items = parse_list(values)
    col = F.col(c) if isinstance(c, str) else c
    if not items:
        return F.lit(False)
    return F.coalesce(col.isin(items), F.lit(False))


def filter_by_list(df: DataFrame, column: str, values: str | None) -> DataFrame:
    """Keep rows whose normalised ``column`` is an item of the pipe-delimited list."""
    return df.filter(list_filter(column, values))


def select_tasks(sample: DataFrame, codes: str | None, facility: int | None = None) -> DataFrame:
    """Distinct ``(facility_id, task_code)`` of the sites' samples among the listed events.

    A NULL list selects every non-null event of the site.
    """
    s = filter_facility(sample, facility).filter(F.col("task_code").isNotNull())
    if codes is not None:
        s = s.filter(list_filter("task_code", codes))
    return s.select("facility_id", "task_code").distinct()


def number_tasks(tasks: DataFrame) -> DataFrame:
    """1-based ``task_id`` per site in event-code order.

    The window is partitioned by site: the number of events of one site is
    small whatever the data volume.
    """
    w = Window.partitionBy("facility_id").orderBy("task_code")
    return tasks.withColumn("task_id", F.row_number().over(w).cast("int"))


def resolve_method_group(
    members: DataFrame, analytes: DataFrame, group: str | None, params: str | None = None
) -> DataFrame:
    """Rows ``(grp_name, analytic_method, fraction, cas_rn, parameter)`` of one analyte group.

    With a name list only members whose chemical name equals an item,
    ignoring case, are kept; with no group, all members matching the names.
    Repeated member rows appear once.
    """
    m = members
    if group is not None:
        m = m.filter(F.col("grp_code") == F.lit(norm_text(group)))
    names = parse_list(params)
    if params is not None:
        if not names:
            return m.limit(0).select("grp_name", "analytic_method", "fraction", "cas_rn", "parameter")
        wanted = analytes.filter(F.upper(F.col("chemical_name")).isin(names)).select("cas_rn").distinct()
        m = m.join(wanted, "cas_rn", "left_semi")
    elif group is None:
        raise ValueError("give an analyte group, a name list or both")
    return m.select("grp_name", "analytic_method", "fraction", "cas_rn", "parameter").distinct()


def group_member_filter(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep rows whose (method, folded fraction, analyte) belongs to the group.

    Only the result side is folded, so a member coded ``N`` never matches.
    A semi-join: membership never repeats a result.
    """
    keys = members.select("analytic_method", F.col("fraction").alias("_folded_fraction"), "cas_rn").distinct()
    rows = df.withColumn("_folded_fraction", fold_fraction("fraction"))
    return rows.join(keys, ["analytic_method", "_folded_fraction", "cas_rn"], "left_semi").drop("_folded_fraction")


def join_method_group(df: DataFrame, members: DataFrame) -> DataFrame:
    """Join rows to their group member rows (alias and stored group name attached).

    One row per row and matching member row; the fraction returned is the
    row's own normalised code.
    """
    m = members.select(
        "analytic_method", F.col("fraction").alias("_folded_fraction"), "cas_rn", "grp_name", "parameter"
    )
    rows = df.withColumn("_folded_fraction", fold_fraction("fraction"))
    return rows.join(m, ["analytic_method", "_folded_fraction", "cas_rn"]).drop("_folded_fraction")


def join_tasks(df: DataFrame, tasks: DataFrame) -> DataFrame:
    """Keep rows of the numbered events and attach ``task_id``; NULL events drop out."""
    return df.join(tasks.select("facility_id", "task_code", "task_id"), ["facility_id", "task_code"])
