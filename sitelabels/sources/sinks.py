"""Storing label tables for the mapping tool.

Every write publishes a new version under the target folder
(``<target>/run=<id>``) and never deletes anything. Readers see the latest
*complete* version: Spark's file committer marks a finished write with
``_SUCCESS``, so a write that stopped half-way is never read. A rerun thus
replaces what readers get without failing or appending, and a rerun after
a stop leaves exactly one complete copy visible. Older versions stay on
disk until the site team's retention removes them. Tools that read tables by
name are given a catalog view, which each write switches to its own version.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_PREFIX = "run="

OUTPUT_SETTING = "spark.sitelabels.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, made known to the context.

    Read from the context or from ``spark.checkpoint.dir``. Only a
    ``local`` session without the setting gets a fresh folder of its own;
    on a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="sitelabels-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """The shared folder label tables are written under.

    ``spark.sitelabels.outputDir`` when set, else a ``sitelabels`` folder
    beside the checkpoint data in the cluster's checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/sitelabels"


def new_run_id() -> str:
    """A run id that sorts in time order and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def complete_runs(spark: SparkSession, target: str) -> list[str]:
    """Run ids under ``target`` whose write committed, oldest first."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return []
    runs = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(RUN_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                runs.append(name[len(RUN_PREFIX):])
    return sorted(runs)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a version folder written in several steps as complete."""
    fs, root, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(root, "_SUCCESS"), False).close()


def publish(df: DataFrame, target: str, partition_by: list[str] | None = None, run: str | None = None) -> str:
    """Write ``df`` as a new version under ``target``; return its run id."""
    run = run or new_run_id()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{target.rstrip('/')}/{RUN_PREFIX}{run}")
    return run


def read_latest(spark: SparkSession, target: str, schema) -> DataFrame:
    """The latest complete version under ``target`` (empty when there is none)."""
    runs = complete_runs(spark, target)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/{RUN_PREFIX}{runs[-1]}")


def write_labels(df: DataFrame, target: str, view: str | None = None) -> DataFrame:
    """Publish ``df`` at ``target`` as its new version and read that version back.

    With ``view``, the catalog view of that name is switched to the new version
    in one step: whoever reads it gets the rows and columns of one run.
    """
    run = publish(df, target)
    if view:
        name = ".".join(f"`{part}`" for part in view.split("."))
        path = f"{target.rstrip('/')}/{RUN_PREFIX}{run}".replace("`", "``")
        df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return read_latest(df.sparkSession, target, df.schema)


def write_partitioned(df: DataFrame, target: str, by: list[str], covered: DataFrame) -> str:
    """Publish ``df`` partitioned by ``by`` as a new version; return its run id.

    ``covered`` has the values of ``by`` that this version answers for, also
    those without any row: their earlier output is replaced by nothing.

    Read with :func:`read_latest_partitions`, which takes each partition
    value from the latest complete version holding it: a request's new
    output replaces its old one while other requests keep theirs.
    """
    # The list comes first: if the run stops before its rows are complete, readers pass over both.
    run = new_run_id()
    covered.select(*by).distinct().withColumn("_run", F.lit(run)).write.mode("append").parquet(f"{target.rstrip('/')}/_covered")
    # Each value's rows come together first, else every task writes a file for each value.
    return publish(df.hint("rebalance", *by), target, by, run)


def read_latest_partitions(spark: SparkSession, target: str, schema, by: list[str]) -> DataFrame:
    """For each value of ``by``, its rows from the latest complete version that covers it.

    Versions that no value needs any more are not opened.
    """
    runs = complete_runs(spark, target)
    if not runs:
        return spark.createDataFrame([], schema)
    covered = spark.read.parquet(f"{target.rstrip('/')}/_covered").where(F.col("_run").isin(runs))
    latest = covered.groupBy(*by).agg(F.max("_run").alias("_run"))
    runs = [r["_run"] for r in latest.select("_run").distinct().collect()]
    paths = [f"{target.rstrip('/')}/{RUN_PREFIX}{r}" for r in runs]
    rows = (
        spark.read.schema(schema).option("basePath", target).parquet(*paths)
        .withColumn("_run", F.regexp_extract(F.input_file_name(), RUN_PREFIX + r"([^/]+)", 1))
    )
    return rows.join(latest, [*by, "_run"], "left_semi").drop("_run")
