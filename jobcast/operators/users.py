"""User operators: skills, newest directory entry, runtime trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcast.functions.text import sorted_set_keep_null

PROFILE_COLUMNS = (
    "bl",
    "pl",
    "mag",
    "city",
    "country",
    "directmanagerid",
    "sitecode",
    "identitystatus",
    "identitytype",
)


def job_users(jobs: DataFrame) -> DataFrame:
    """Distinct non-NULL users who have jobs."""
    return jobs.select("user_name").where(F.col("user_name").isNotNull()).distinct()


def restrict_to_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user_name is one of ``users`` (exact, case-sensitive)."""
    return df.join(users, "user_name", "left_semi")


def user_skill_sets(allocations: DataFrame, users: DataFrame) -> DataFrame:
    """Per job-running user: sorted sets of skills and job classes, NULL kept last."""
    return (
        restrict_to_users(allocations, users)
        .groupBy("user_name")
        .agg(
            sorted_set_keep_null(F.col("skills")).alias("user_skills"),
            sorted_set_keep_null(F.col("job_classification")).alias("job_class"),
        )
    )


def latest_snapshot(directory: DataFrame) -> DataFrame:
    """Rows of the newest snapshot of the whole directory.

    The newest stamp is a one-row aggregate, broadcast into an equi-join.
    """
    newest = directory.agg(F.max("ingested_at").alias("ingested_at"))
    return directory.join(F.broadcast(newest), "ingested_at").select(*directory.columns)


def latest_directory(directory: DataFrame, users: DataFrame) -> DataFrame:
    """Newest-snapshot entries of job-running users."""
    return restrict_to_users(latest_snapshot(directory), users)


def user_profiles(latest: DataFrame, skills: DataFrame) -> DataFrame:
    """Newest directory entry plus allocation skills and classes."""
    return latest.join(skills, "user_name", "left").select("user_name", *PROFILE_COLUMNS, "user_skills", "job_class")


def daily_mean_runtime(jobs: DataFrame) -> DataFrame:
    """Mean runtime of jobs (longest runs) per project, user and start day."""
    return jobs.groupBy("project_name", "user_name", "start_date").agg(
        F.avg("job_run_time").alias("avg_runtime_per_day_for_user"),
        F.count(F.lit(1)).alias("jobs"),
    )


def rolling_runtime_mean(daily: DataFrame, active_days: int = 7) -> DataFrame:
    """Mean of the current and up to six previous active days' daily means.

    The window is per (project, user) over its active days only, a series at
    most as long as the log window, so no partition grows with the data.
    """
    frame = (
        Window.partitionBy("project_name", "user_name").orderBy("start_date").rowsBetween(-(active_days - 1), 0)
    )
    return daily.select(
        "project_name",
        "user_name",
        "start_date",
        "avg_runtime_per_day_for_user",
        F.avg("avg_runtime_per_day_for_user").over(frame).alias("moving_average"),
    )


def attach_user_profile(jobs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of jobs to their user's profile; NULL users match nothing."""
    return jobs.join(profiles, "user_name", "left")


def attach_moving_average(jobs: DataFrame, rolling: DataFrame) -> DataFrame:
    """Left join of jobs to the runtime trend of their project, user and start day.

    A NULL in any of the three keys never matches.
    """
    trend = rolling.select(
        F.col("project_name").alias("_p"), F.col("user_name").alias("_u"), F.col("start_date").alias("_d"), "moving_average"
    )
    cond = (F.col("project_name") == F.col("_p")) & (F.col("user_name") == F.col("_u")) & (F.col("start_date") == F.col("_d"))
    return jobs.join(trend, cond, "left").drop("_p", "_u", "_d")


def user_features(jobs: DataFrame, profiles: DataFrame, rolling: DataFrame) -> DataFrame:
    """Jobs with their user's profile and the runtime trend on their start day."""
    base = jobs.select(
        "project_name", "user_name", "job_description", "submit_time_gmt", "job_mem_usage", "row_sha2", "start_date"
    )
    joined = attach_moving_average(attach_user_profile(base, profiles), rolling)
    return joined.select(
        "project_name",
        "user_name",
        "job_description",
        "submit_time_gmt",
        "job_mem_usage",
        "row_sha2",
        *PROFILE_COLUMNS,
        "user_skills",
        "job_class",
        "moving_average",
    )


def directory_leavers(directory: DataFrame) -> DataFrame:
    """Users with rows in the directory but none in its newest snapshot."""
    newest = directory.agg(F.max("ingested_at").alias("_newest"))
    per_user = directory.groupBy("user_name").agg(
        F.max("ingested_at").alias("last_seen"),
        F.max_by("identitystatus", "ingested_at").alias("last_status"),
    )
    return per_user.join(F.broadcast(newest), F.col("last_seen") < F.col("_newest")).drop("_newest")


def directory_changes(directory: DataFrame) -> DataFrame:
    """Snapshot rows whose city, country, site or status differ from the previous one."""
    tracked = ("city", "country", "identitystatus", "sitecode")  # output order, ascending
    per_user = Window.partitionBy("user_name").orderBy("ingested_at")
    prev = directory.select(
        "user_name",
        "ingested_at",
        *tracked,
        F.lag("ingested_at").over(per_user).alias("previous_ingested_at"),
        *[F.lag(c).over(per_user).alias(f"_prev_{c}") for c in tracked],
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in tracked]),
        lambda x: x.isNotNull(),
    )
    return (
        prev.where(F.col("previous_ingested_at").isNotNull())
        .withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select("user_name", "ingested_at", "previous_ingested_at", "changed")
    )
