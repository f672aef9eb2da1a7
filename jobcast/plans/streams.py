"""Streaming jobs run over a table folder until every available file is processed.

Each call streams the folder's job log or tool log into a fresh workspace,
with its own checkpoint, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobcast.sources.tables import JOB_RUNS
from jobcast.streaming import jobs
from jobcast.streaming.sinks import run_to_completion
from jobcast.workspace import Workspace


def _source(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def streaming_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicated run table ingested from the job log as a stream."""
    ws = Workspace(spark)
    accepted, rejected = jobs.start_log_ingest(
        spark, _source(root, "job_runs"), ws.table_path("runs"), ws.table_path("quarantine"), ws.table_path("_checkpoints")
    )
    run_to_completion(accepted)
    run_to_completion(rejected)
    return _read(spark, ws.table_path("runs"), JOB_RUNS)


def streaming_job_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-job runtime statistics maintained from the streaming job log."""
    ws = Workspace(spark)
    run_to_completion(
        jobs.start_job_stats(spark, _source(root, "job_runs"), ws.table_path("job_stats"), ws.table_path("_checkpoint"))
    )
    return jobs.job_stats_table(spark, ws.table_path("job_stats"))


def streaming_daily_runtime(spark: SparkSession, root: str) -> DataFrame:
    """Daily run counts and mean runtime per cluster and queue, from the stream."""
    ws = Workspace(spark)
    run_to_completion(
        jobs.start_daily_runtime(
            spark, _source(root, "job_runs"), ws.table_path("daily_runtime"), ws.table_path("_checkpoint")
        )
    )
    return jobs.daily_runtime_table(spark, ws.table_path("daily_runtime"))


def streaming_tool_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per-job tool and vendor sets maintained from the streaming tool log."""
    ws = Workspace(spark)
    run_to_completion(
        jobs.start_tool_sets(spark, _source(root, "tool_log"), ws.table_path("tool_sets"), ws.table_path("_checkpoint"))
    )
    return jobs.tool_sets_table(spark, ws.table_path("tool_sets"))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# --- Reference SQL (DuckDB dialect) -------------------------------------
STREAMING_LOG_INGEST_SQL = """
SELECT * FROM job_runs
WHERE job_run_time >= 0 AND job_description IS NOT NULL AND user_name IS NOT NULL
  AND finish_time_gmt >= start_time_gmt
QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1
"""

STREAMING_JOB_STATS_SQL = """
WITH runs AS (
    SELECT * FROM job_runs
    WHERE job_description LIKE '%~%' AND cluster_name IN ('eu-hpc01', 'ap-cloud03')
      AND queue_name NOT IN ('interq', 'spotq') AND job_name NOT LIKE 'DCV%' AND job_exit_status = 'DONE'
    QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1
)
SELECT job_description, user_name, count(*) AS runs, avg(job_run_time) AS mean_runtime,
       stddev_samp(job_run_time) AS stdev_runtime, max(job_run_time) AS max_runtime, max(start_time_gmt) AS last_start
FROM runs GROUP BY job_description, user_name
"""

STREAMING_DAILY_RUNTIME_SQL = """
WITH runs AS (SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1)
SELECT CAST(start_time_gmt AS DATE) AS start_date, cluster_name, queue_name, count(*) AS runs,
       count(*) FILTER (WHERE job_exit_status = 'DONE') AS done_runs, avg(job_run_time) AS mean_runtime
FROM runs GROUP BY 1, 2, 3
"""

STREAMING_TOOL_SETS_SQL = """
SELECT user_name, job_description, list_sort(list(DISTINCT split_part(package, '-', 2))) AS tool,
       list_sort(list(DISTINCT split_part(package, '-', 1))) AS vendor
FROM tool_log
WHERE year = 2024 AND month IN (1) AND job_description LIKE '%~%' AND package LIKE '%-%'
GROUP BY user_name, job_description
"""
