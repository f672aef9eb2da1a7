"""Readers for the job log and its lookup tables.

Each table is read with a declared schema, never an inferred one, so a
malformed file fails loudly instead of silently changing types.  A table is
found at ``{root}/{name}.parquet``, which may be a single file or a folder of
files; when the job log is laid out in ``year=/month=/day=`` folders the
window filters below become partition filters and unread days are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from jobcast.config import Workload


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, TS, D = StringType(), TimestampNTZType(), DateType()

JOB_RUNS = _schema(
    ("row_sha2", S),
    ("project_name", S),
    ("user_name", S),
    ("user_group", S),
    ("cluster_name", S),
    ("queue_name", S),
    ("job_description", S),
    ("job_name", S),
    ("job_cmd", S),
    ("job_exit_status", S),
    ("submit_time_gmt", TS),
    ("start_time_gmt", TS),
    ("finish_time_gmt", TS),
    ("start_time", TS),
    ("job_run_time", LongType()),
    ("mem_req", DoubleType()),
    ("job_mem_usage", DoubleType()),
    ("num_slots", IntegerType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
)

TOOL_LOG = _schema(
    ("user_name", S),
    ("job_description", S),
    ("package", S),
    ("used_at", TS),
    ("year", IntegerType()),
    ("month", IntegerType()),
)

PROJECT_ALIASES = _schema(("project_id", S), ("alias", S))
PROJECT_REGISTRY = _schema(("project_id", S), ("name", S))

PROJECT_PLAN = _schema(
    ("project_id", S),
    ("version_code", S),
    ("design_revision_code", S),
    ("milestone_code", S),
    ("phase_gate_milestone_code", S),
    ("actual_date", D),
    ("forecast_date", D),
)

MILESTONE_MAP = _schema(("milestone_code", S), ("milestone_code_mapping", S))

PROJECTS = _schema(
    ("project_id", S),
    ("version_code", S),
    ("project_mag_code", S),
    ("project_life_cycle", S),
    ("project_type", S),
    ("pf_product_type", S),
    ("pf_product_group_name", S),
    ("complexity_code", S),
    ("ifrs_type", S),
    ("ifrs_code", S),
    ("technology", S),
    ("pf_segment_name", S),
    ("pf_level_6", S),
    ("start_date", D),
    ("finish_date", D),
)

ALLOCATIONS = _schema(("user_name", S), ("job_classification", S), ("skills", S))

STAFF_DIRECTORY = _schema(
    ("user_name", S),
    ("bl", S),
    ("pl", S),
    ("mag", S),
    ("city", S),
    ("country", S),
    ("directmanagerid", S),
    ("sitecode", S),
    ("identitystatus", S),
    ("identitytype", S),
    ("ingested_at", TS),
)

CITY_ZONES = _schema(("city", S), ("country", S), ("timezone", S))

SCHEMAS: dict[str, StructType] = {
    "job_runs": JOB_RUNS,
    "tool_log": TOOL_LOG,
    "project_aliases": PROJECT_ALIASES,
    "project_registry": PROJECT_REGISTRY,
    "project_plan": PROJECT_PLAN,
    "milestone_map": MILESTONE_MAP,
    "projects": PROJECTS,
    "allocations": ALLOCATIONS,
    "staff_directory": STAFF_DIRECTORY,
    "city_zones": CITY_ZONES,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """The input tables of one data folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def job_log_window(self, cfg: Workload, first_day: int | None = None, last_day: int | None = None) -> DataFrame:
        """The job log restricted to delivery days of the configured window.

        The predicate is on the partition columns only, so it reaches the scan
        as a partition filter (or a pushed row-group filter for flat files).
        """
        first = cfg.first_day if first_day is None else first_day
        last = cfg.last_day if last_day is None else last_day
        return self.job_runs.where(
            (F.col("year") == cfg.year) & F.col("month").isin(*cfg.months) & F.col("day").between(first, last)
        )

    def tool_log_window(self, cfg: Workload) -> DataFrame:
        """Tool-usage events of the configured months."""
        return self.tool_log.where((F.col("year") == cfg.tool_year) & F.col("month").isin(*cfg.tool_months))
