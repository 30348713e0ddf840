"""Base tables: declared schemas, normalisation of codes, and staging.

A source is one of three (:func:`open_tables` tells them apart):

* a raw folder with one Parquet dataset per table, named ``<table>.parquet``
  (a file or a folder of part files);
* a folder of stored tables, made by :func:`stage_tables`;
* the name of a schema whose catalog tables :func:`register_tables` made.

Tables are read with their declared schema, so a drifting file fails loudly
instead of silently changing types.

Normalising codes here, once, keeps every later comparison a plain
equality. Staging the normalised tables (:func:`stage_tables`) partitioned
by ``facility_id`` lets later report runs prune to one site and push code
filters into the Parquet scan, which a filter on ``upper(rtrim(c))`` over
the raw files cannot do.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelabels.functions.codes import code, unit
from sitelabels.sources.sinks import RUN_PREFIX, complete_runs, mark_complete, new_run_id, path_exists

SCHEMAS: dict[str, str] = {
    "dt_result": (
        "test_id bigint, facility_id int, cas_rn string, result_value decimal(18,6), result_unit string, "
        "detect_flag string, reportable_result string, result_type_code string, validated_yn string, "
        "reporting_qualifier string, interpreted_qualifiers string, lab_qualifiers string, "
        "reporting_detection_limit decimal(18,6), method_detection_limit decimal(18,6), "
        "dilution_factor decimal(18,6), result_comment string"
    ),
    "dt_test": (
        "test_id bigint, facility_id int, sample_id bigint, analytic_method string, fraction string, "
        "analysis_date timestamp_ntz"
    ),
    "dt_sample": (
        "sample_id bigint, facility_id int, sys_sample_code string, sys_loc_code string, task_code string, "
        "sample_type_code string, matrix_code string, sample_date timestamp_ntz, start_depth decimal(18,6), "
        "end_depth decimal(18,6)"
    ),
    "rt_analyte": "cas_rn string, chemical_name string, analyte_type string",
    "method_group_members": "grp_name string, analytic_method string, fraction string, cas_rn string, parameter string",
    "dt_action_level_parameter": "action_level_code string, param_code string, action_level decimal(18,6), unit string",
    "unit_factors": "from_unit string, to_unit string, factor decimal(18,6)",
    "dt_location": "facility_id int, sys_loc_code string, loc_name string, subfacility_code string, loc_type string",
    "dt_coordinate": "facility_id int, sys_loc_code string, coord_type_code string, x_coord double, y_coord double",
    "dt_subfacility": "facility_id int, subfacility_code string, subfacility_name string",
    "report_requests": (
        "request_id bigint, facility_id int, report_kind string, task_codes string, mth_grp string, params string, "
        "coord_type string, units string, screening_level string, t_or_d string, show_detects_only string, "
        "show_unvalidated_yn string, requested_at timestamp_ntz"
    ),
}
SCHEMAS["standing_requests"] = SCHEMAS["report_requests"]

# Tables a source may lack: only the jobs over requests need them.
OPTIONAL_TABLES = ("report_requests", "standing_requests")

# Code columns compared ignoring case and trailing blanks: upper-cased.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "dt_result": (
        "cas_rn", "detect_flag", "reportable_result", "result_type_code", "validated_yn",
        "reporting_qualifier", "interpreted_qualifiers",
    ),
    "dt_test": ("analytic_method", "fraction"),
    "dt_sample": ("sys_sample_code", "sys_loc_code", "task_code", "sample_type_code", "matrix_code"),
    "rt_analyte": ("cas_rn",),
    "method_group_members": ("analytic_method", "fraction", "cas_rn"),
    "dt_action_level_parameter": ("action_level_code", "param_code"),
    "unit_factors": (),
    "dt_location": ("sys_loc_code", "subfacility_code"),
    "dt_coordinate": ("sys_loc_code", "coord_type_code"),
    "dt_subfacility": ("subfacility_code",),
}

# Unit columns: lower-cased.
UNIT_COLUMNS: dict[str, tuple[str, ...]] = {
    "dt_result": ("result_unit",),
    "dt_action_level_parameter": ("unit",),
    "unit_factors": ("from_unit", "to_unit"),
}

# Tables that grow with the data and carry a site key; staged partitioned by it.
SITE_TABLES = ("dt_result", "dt_test", "dt_sample", "dt_location", "dt_coordinate", "dt_subfacility")

# Lookup tables of one fixed size whatever the data volume; broadcast once
# their estimated size is checked against BROADCAST_BYTES.
LOOKUP_TABLES = ("rt_analyte", "method_group_members", "dt_action_level_parameter", "unit_factors")
BROADCAST_BYTES = 64 * 1024 * 1024

RESULT_COLUMNS = (
    "test_id", "facility_id", "cas_rn", "result_value", "result_unit", "detect_flag", "reportable_result",
    "result_type_code", "validated_yn", "reporting_qualifier", "interpreted_qualifiers",
)


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one base table with its declared schema, as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Normalise one table's code and unit columns; other columns stay as stored.

    The group name keeps its stored spelling for display and gains a
    normalised ``grp_code`` for matching.
    """
    replaced = {c: code(c) for c in CODE_COLUMNS.get(name, ())}
    replaced.update({c: unit(c) for c in UNIT_COLUMNS.get(name, ())})
    out = df.withColumns(replaced) if replaced else df
    if name == "method_group_members":
        out = out.withColumn("grp_code", code("grp_name"))
    return out


@dataclass
class Tables:
    """The normalised base tables of one source."""

    result: DataFrame
    test: DataFrame
    sample: DataFrame
    analyte: DataFrame
    members: DataFrame
    levels: DataFrame
    factors: DataFrame
    location: DataFrame
    coordinate: DataFrame
    subfacility: DataFrame
    requests: DataFrame | None = None
    standing: DataFrame | None = None
    _checked: dict = field(default_factory=dict, repr=False)

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size lookup table, broadcast once its size is checked.

        The check reads the optimizer's size estimate of the scan (the
        table's file size), so it runs no job. Beyond
        :data:`BROADCAST_BYTES` the table is returned plain and adaptive
        execution picks the join strategy from runtime sizes.
        """
        df = getattr(self, name)
        if name not in self._checked:
            size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            self._checked[name] = int(str(size)) <= BROADCAST_BYTES
        return F.broadcast(df) if self._checked[name] else df


TABLE_FIELDS = {
    "result": "dt_result",
    "test": "dt_test",
    "sample": "dt_sample",
    "analyte": "rt_analyte",
    "members": "method_group_members",
    "levels": "dt_action_level_parameter",
    "factors": "unit_factors",
    "location": "dt_location",
    "coordinate": "dt_coordinate",
    "subfacility": "dt_subfacility",
    "requests": "report_requests",
    "standing": "standing_requests",
}


def _read_all(read) -> Tables:
    """Tables from ``read(name)``; an optional table that does not exist is None."""
    frames = {}
    for attr, name in TABLE_FIELDS.items():
        try:
            frames[attr] = read(name)
        except AnalysisException as e:
            if name not in OPTIONAL_TABLES or e.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                raise
            frames[attr] = None
    return Tables(**frames)


def load_tables(spark: SparkSession, source: str) -> Tables:
    """Read every base table of a raw folder with its schema and normalise its codes."""
    return _read_all(lambda name: normalise(read_table(spark, source, name), name))


def stored_schema(name: str) -> str:
    """Columns of a stored table: the base table's, and the code that group names are matched by."""
    return SCHEMAS[name] + (", grp_code string" if name == "method_group_members" else "")


def stored_columns(name: str) -> list[str]:
    return re.findall(r"(\w+) \w+(?:\(\d+,\d+\))?(?:,|$)", stored_schema(name))


def stage_tables(tables: Tables, target: str) -> str:
    """Store the normalised tables under ``target`` for later report runs.

    Each staging is a new version ``<target>/run=<id>``, marked complete
    once every table is stored; nothing earlier is deleted. Site tables are
    partitioned by ``facility_id``: rows are gathered by site, so the number
    of files follows the data, and adaptive execution splits a large site
    over several tasks. Read the latest complete version with
    :func:`load_staged`. Returns the version's folder.
    """
    folder = f"{target.rstrip('/')}/{RUN_PREFIX}{new_run_id()}"
    for attr, name in TABLE_FIELDS.items():
        df = getattr(tables, attr)
        if df is None:
            continue
        if name in SITE_TABLES:
            writer = df.hint("rebalance", "facility_id").write.partitionBy("facility_id")
        else:
            writer = df.write
        writer.mode("errorifexists").parquet(table_path(folder, name))
    mark_complete(tables.result.sparkSession, folder)
    return folder


def load_staged(spark: SparkSession, target: str) -> Tables:
    """Read the latest complete staging of :func:`stage_tables`, codes normalised."""
    runs = complete_runs(spark, target)
    if not runs:
        raise FileNotFoundError(f"no complete staging under {target}")
    folder = f"{target.rstrip('/')}/{RUN_PREFIX}{runs[-1]}"
    return _read_all(
        lambda name: spark.read.schema(stored_schema(name)).parquet(table_path(folder, name)).select(*stored_columns(name))
    )


def register_tables(spark: SparkSession, folder: str, schema: str) -> None:
    """Make the tables stored in ``folder`` (from :func:`stage_tables`) the catalog tables of ``schema``.

    The catalog tables only point at the stored files, so replacing an
    earlier registration deletes no data. A table of the same name that
    owns its files is left alone and fails the run.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{_quoted(folder)}/catalog'")
    for name in TABLE_FIELDS.values():
        full = f"`{schema}`.`{name}`"
        if spark.catalog.tableExists(full):
            if spark.catalog.getTable(full).tableType != "EXTERNAL":
                raise ValueError(f"{full} owns its files and is not replaced")
            spark.sql(f"DROP TABLE {full}")
        path = table_path(folder, name)
        if name in OPTIONAL_TABLES and not path_exists(spark, path):
            continue
        by_site = "PARTITIONED BY (facility_id)" if name in SITE_TABLES else ""
        spark.sql(f"CREATE TABLE {full} ({stored_schema(name)}) USING parquet {by_site} LOCATION '{_quoted(path)}'")
        if by_site:
            spark.catalog.recoverPartitions(full)


def _quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def load_catalog(spark: SparkSession, schema: str) -> Tables:
    """Read the catalog tables of ``schema`` (from :func:`register_tables`), codes normalised."""
    return _read_all(lambda name: spark.table(f"`{schema}`.`{name}`").select(*stored_columns(name)))


def open_tables(spark: SparkSession, source: str) -> Tables:
    """The base tables of a raw folder, a folder of stored tables or a catalog schema."""
    if "/" not in source and spark.catalog.databaseExists(source):
        return load_catalog(spark, source)
    if complete_runs(spark, source):
        return load_staged(spark, source)
    return load_tables(spark, source)
