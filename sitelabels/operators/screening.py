"""Screening levels and the detect and exceedance flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelabels.functions.codes import norm_text, norm_unit
from sitelabels.operators.joins import MEASURE, convert_units


def screening_levels(
    levels: DataFrame, factors: DataFrame, level_set: str | None, units: str, convert: bool = True
) -> DataFrame:
    """One set's levels ``(param_code, action_level, action_level_unit)`` in the target unit.

    Without a factor to the target unit the level is NULL and keeps its own
    unit. ``convert=False`` keeps stored levels and units (the old fraction
    report compared converted results with unconverted levels).
    """
    chosen = levels.filter(F.col("action_level_code") == F.lit(norm_text(level_set)))
    if not convert:
        return chosen.select(
            "param_code", F.col("action_level").cast(MEASURE).alias("action_level"), F.col("unit").alias("action_level_unit")
        )
    converted = convert_units(
        chosen, norm_unit(units), factors, value="action_level", unit="unit",
        out_value="_level", out_unit="action_level_unit", flag="_converted",
    )
    return converted.select(
        "param_code",
        F.when(F.col("_converted"), F.col("_level")).cast(MEASURE).alias("action_level"),
        "action_level_unit",
    )


def run_screening_levels(
    runs: DataFrame, levels: DataFrame, factors: DataFrame, scope: Sequence[str], convert: bool = True
) -> DataFrame:
    """Levels for many runs: ``runs`` holds ``scope + (_level_set, _units)``.

    Returns ``scope + (param_code, action_level, action_level_unit)``.
    """
    chosen = runs.select(*dict.fromkeys([*scope, "_level_set", "_units"])).distinct().join(
        levels, F.col("_level_set") == F.col("action_level_code")
    )
    if not convert:
        return chosen.select(
            *scope, "param_code", F.col("action_level").cast(MEASURE).alias("action_level"),
            F.col("unit").alias("action_level_unit"),
        )
    converted = convert_units(
        chosen, F.col("_units"), factors, value="action_level", unit="unit",
        out_value="_level", out_unit="action_level_unit", flag="_converted",
    )
    return converted.select(
        *scope, "param_code", F.when(F.col("_converted"), F.col("_level")).cast(MEASURE).alias("action_level"),
        "action_level_unit",
    )


def attach_screening_levels(df: DataFrame, levels: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Left join on the analyte: results without a level survive with NULLs.

    A set with two rows for one analyte repeats the result once per row.
    """
    lv = levels.select(*scope, F.col("param_code").alias("cas_rn"), "action_level", "action_level_unit")
    return df.join(lv, [*scope, "cas_rn"], "left")


def detected(c: str = "detect_flag") -> Column:
    """``'1'`` for a detection (flag ``Y``), otherwise ``'0'``, NULL included."""
    return F.when(F.col(c) == F.lit("Y"), F.lit("1")).otherwise(F.lit("0"))


def exceeds(units: str | Column, value: str = "converted_result", unit: str = "converted_result_unit") -> Column:
    """``'1'`` when detected, in the target unit, and ``value >= level`` as decimals."""
    target = F.lit(norm_unit(units)) if isinstance(units, str) else units
    hit = (
        (F.col("detect_flag") == F.lit("Y"))
        & (F.col(unit) == target)
        & F.col(value).isNotNull()
        & F.col("action_level").isNotNull()
        & (F.col(value) >= F.col("action_level"))
    )
    return F.when(F.coalesce(hit, F.lit(False)), F.lit("1")).otherwise(F.lit("0"))
