"""Project operators: milestone calendar, as-of milestone state, attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.text import sorted_set
from jobcast.operators.quantiles import lower_median

ATTRIBUTE_COLUMNS = (
    "project_mag_code",
    "project_life_cycle",
    "project_type",
    "pf_product_type",
    "pf_product_group_name",
    "complexity_code",
    "ifrs_type",
    "ifrs_code",
    "technology",
    "pf_segment_name",
    "pf_level_6",
)

MILESTONE_COLUMNS = ("milestone_forecast_date", "milestone_code_mapping", "design_revision_code")


def published_milestones(plan: DataFrame, cfg: Workload) -> DataFrame:
    """Published plan rows carrying a milestone or a phase-gate code."""
    return plan.where(
        (F.col("version_code") == cfg.published_version)
        & (F.col("milestone_code").isNotNull() | F.col("phase_gate_milestone_code").isNotNull())
    )


def map_milestones(plan: DataFrame, milestone_map: DataFrame) -> DataFrame:
    """Pair plan rows with every map row whose code equals either of their codes.

    The OR-condition is split into two equi-joins so neither side needs a
    nested loop; the second join skips pairs the first already produced
    (both codes equal).  The map is a fixed, small table and is broadcast.
    """
    mapping = F.broadcast(milestone_map.select(F.col("milestone_code").alias("_code"), "milestone_code_mapping"))
    by_milestone = plan.join(mapping, plan["milestone_code"] == mapping["_code"])
    by_gate = plan.join(mapping, plan["phase_gate_milestone_code"] == mapping["_code"]).where(
        ~F.col("milestone_code").eqNullSafe(F.col("phase_gate_milestone_code"))
    )
    return by_milestone.unionByName(by_gate).drop("_code")


def milestone_calendar(plan: DataFrame, milestone_map: DataFrame, cfg: Workload) -> DataFrame:
    """Per project and forecast date: the milestone classes due and their revisions.

    Within one (actual date, project, class) only the row with the earliest
    forecast date, then the smallest revision (NULL last) is kept.
    """
    mapped = map_milestones(published_milestones(plan, cfg), milestone_map)
    first = F.min(
        F.struct(
            F.col("forecast_date").isNull().alias("k1"),
            F.col("forecast_date").alias("forecast_date"),
            F.col("design_revision_code").isNull().alias("k2"),
            F.col("design_revision_code").alias("design_revision_code"),
        )
    )
    deduped = mapped.groupBy("actual_date", "project_id", "milestone_code_mapping").agg(first.alias("_first")).select(
        "project_id", "milestone_code_mapping", "_first.forecast_date", "_first.design_revision_code"
    )
    return deduped.groupBy("project_id", "forecast_date").agg(
        F.array_sort(F.collect_list("milestone_code_mapping")).alias("milestone_code_mapping"),
        sorted_set(F.col("design_revision_code")).alias("design_revision_code"),
    )


def attach_milestone_asof(jobs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Backward as-of join: each job's latest calendar entry on or before its start.

    The calendar is turned into validity intervals [forecast, next forecast)
    per project, so the join is an equi-join on project plus a range test
    and every job matches at most one interval; no ranking of all earlier
    milestones is needed.  Jobs without a match are kept with NULLs.
    """
    per_project = Window.partitionBy("project_id").orderBy("forecast_date")
    intervals = (
        calendar.where(F.col("forecast_date").isNotNull())
        .withColumn("_valid_to", F.lead("forecast_date").over(per_project))
        .select(
            F.col("project_id").alias("_project_id"),
            F.col("forecast_date").alias("milestone_forecast_date"),
            "_valid_to",
            "milestone_code_mapping",
            "design_revision_code",
        )
    )
    cond = (
        (F.col("project_name") == F.col("_project_id"))
        & (F.col("start_date") >= F.col("milestone_forecast_date"))
        & (F.col("_valid_to").isNull() | (F.col("start_date") < F.col("_valid_to")))
    )
    return jobs.join(intervals, cond, "left").drop("_project_id", "_valid_to")


def project_attributes(projects: DataFrame, cfg: Workload) -> DataFrame:
    """Published master data of real portfolios with project length in weeks."""
    return projects.where(
        (F.col("version_code") == cfg.published_version)
        & (F.col("project_id") != cfg.placeholder_project)
        & ~F.col("pf_product_group_name").isin(*cfg.excluded_groups)
    ).select(
        "project_id",
        *ATTRIBUTE_COLUMNS,
        F.timestamp_diff("WEEK", F.col("start_date"), F.col("finish_date")).alias("project_length"),
    )


def attach_project_attributes(jobs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join of jobs to published attributes; duplicate published rows fan out."""
    attrs = attributes.withColumnRenamed("project_id", "_project_id")
    return jobs.join(attrs, F.col("project_name") == F.col("_project_id"), "left").drop("_project_id")


def milestone_phase_runtime(jobs_with_milestone: DataFrame) -> DataFrame:
    """Per milestone class in force at job start: jobs, mean and lower-median runtime.

    Every job counts, also one without a user: once per distinct class of its
    calendar entry, or for the NULL class if it has none (NULL or empty).
    """
    classes = F.array_distinct(F.col("milestone_code_mapping"))
    exploded = jobs_with_milestone.select(
        F.explode(F.when(F.size(classes) > 0, classes).otherwise(F.array(F.lit(None).cast("string")))).alias(
            "milestone_class"
        ),
        "target_runtime",
    )
    stats = exploded.groupBy("milestone_class").agg(
        F.count(F.lit(1)).alias("jobs"), F.avg("target_runtime").alias("mean_runtime")
    )
    median = lower_median(exploded, "milestone_class", "target_runtime", "median_runtime")
    return stats.join(median, stats["milestone_class"].eqNullSafe(median["_group"]), "left").select(
        "milestone_class", "jobs", "mean_runtime", "median_runtime"
    )
