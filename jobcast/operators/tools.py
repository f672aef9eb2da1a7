"""Tool-usage operators: parse licence events and attach tool sets to jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.text import sorted_set, tool_label


def tool_events(tool_log: DataFrame, cfg: Workload) -> DataFrame:
    """Events of tracked jobs whose package reads ``vendor-tool[-...]``.

    Vendor and tool are kept exactly as written (case and blanks).
    """
    return tool_log.where(
        F.col("job_description").contains(cfg.tracked_marker) & F.col("package").contains("-")
    ).select(
        "user_name",
        "job_description",
        F.split_part("package", F.lit("-"), F.lit(1)).alias("vendor"),
        F.split_part("package", F.lit("-"), F.lit(2)).alias("tool"),
    )


def tool_sets(events: DataFrame) -> DataFrame:
    """Per user and job description: sorted distinct tools and vendors."""
    return events.groupBy("user_name", "job_description").agg(
        sorted_set(F.col("tool")).alias("tool"), sorted_set(F.col("vendor")).alias("vendor")
    )


def tool_features(jobs: DataFrame, sets: DataFrame) -> DataFrame:
    """Jobs with the tools and vendors the tool log observed for them."""
    right = sets.select(
        F.col("user_name").alias("_u"), F.col("job_description").alias("_d"), "tool", "vendor"
    )
    return jobs.join(
        right, (F.col("job_description") == F.col("_d")) & (F.col("user_name") == F.col("_u")), "left"
    ).select("project_name", "user_name", "job_description", "job_cmd", "row_sha2", "tool", "vendor")


def tool_labels(features: DataFrame) -> DataFrame:
    """Canonical label of each job's observed tool set."""
    return features.where(F.col("tool").isNotNull()).select(
        "job_description", "user_name", tool_label(F.col("tool")).alias("tool_list")
    )


def tool_vendor_usage(tool_log: DataFrame, cfg: Workload) -> DataFrame:
    """Monthly uses, users and tracked jobs per vendor and tool (case-folded)."""
    parsed = tool_log.where(F.col("package").contains("-")).select(
        "year",
        "month",
        F.lower(F.trim(F.split_part("package", F.lit("-"), F.lit(1)))).alias("vendor"),
        F.lower(F.trim(F.split_part("package", F.lit("-"), F.lit(2)))).alias("tool"),
        "user_name",
        "job_description",
    )
    tracked_job = F.when(
        F.col("job_description").contains(cfg.tracked_marker), F.struct("user_name", "job_description")
    )
    return parsed.groupBy("year", "month", "vendor", "tool").agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("user_name").alias("users"),
        F.count_distinct(tracked_job).alias("jobs"),
    )
