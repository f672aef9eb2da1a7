"""Operational and data-quality reports over the job log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcast.operators.runs import JOB_KEY


def delivery_date():
    return F.make_date("year", "month", "day")


def one_row_per_run(runs: DataFrame) -> DataFrame:
    """Collapse re-delivered rows: rows sharing row_sha2 are identical."""
    return runs.dropDuplicates(["row_sha2"])


def duplicate_deliveries(runs: DataFrame) -> DataFrame:
    """Row hashes delivered more than once, with copies and delivery-day span."""
    return (
        runs.groupBy("row_sha2")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(delivery_date()).alias("first_delivery"),
            F.max(delivery_date()).alias("last_delivery"),
        )
        .where(F.col("copies") >= 2)
    )


def late_deliveries(runs: DataFrame) -> DataFrame:
    """Per delivery day and cluster: rows, rows delivered after their finish day."""
    lag_days = F.datediff(delivery_date(), F.to_date("finish_time_gmt"))
    late = lag_days > 0
    return runs.groupBy(delivery_date().alias("delivery_date"), "cluster_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, lag_days)).alias("max_days_late"),
    )


def queue_runtime_summary(runs: DataFrame) -> DataFrame:
    """Per cluster and queue: runs, failures, runtime and users, each run once."""
    return (
        one_row_per_run(runs.select("row_sha2", "cluster_name", "queue_name", "job_exit_status", "job_run_time", "user_name"))
        .groupBy("cluster_name", "queue_name")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count(F.when(F.col("job_exit_status") == "EXIT", 1)).alias("failed"),
            F.avg("job_run_time").alias("mean_runtime"),
            F.max("job_run_time").alias("max_runtime"),
            F.count_distinct("user_name").alias("users"),
        )
    )


def queue_wait_times(runs: DataFrame) -> DataFrame:
    """Daily submit-to-start waiting time per cluster and queue, each run once."""
    wait = F.timestamp_diff("SECOND", F.col("submit_time_gmt"), F.col("start_time_gmt"))
    return (
        one_row_per_run(runs.select("row_sha2", "cluster_name", "queue_name", "submit_time_gmt", "start_time_gmt"))
        .withColumn("wait", wait)
        .groupBy("cluster_name", "queue_name", F.to_date("submit_time_gmt").alias("submit_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("wait").alias("mean_wait"),
            F.max("wait").alias("max_wait"),
        )
    )


def approx_runtime_quantiles(eligible: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per queue: exact run count and approximate p50, p90, p99 of runtime.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    per-queue work is bounded however many runs a queue has; its rank error
    is at most 1/accuracy of the count.
    """
    runs = one_row_per_run(eligible.select("row_sha2", "queue_name", "job_run_time")).where(
        F.col("job_run_time").isNotNull()
    )
    q = F.percentile_approx("job_run_time", [0.5, 0.9, 0.99], accuracy)
    return (
        runs.groupBy("queue_name")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select(
            "queue_name",
            "runs",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def memory_efficiency(eligible: DataFrame) -> DataFrame:
    """Per user: how much of the requested memory eligible runs used."""
    runs = one_row_per_run(eligible.select("row_sha2", "user_name", "mem_req", "job_mem_usage")).where(
        (F.col("mem_req") > 0) & F.col("job_mem_usage").isNotNull()
    )
    return runs.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("job_mem_usage") / F.col("mem_req")).alias("mean_usage_ratio"),
        F.avg((F.col("job_mem_usage") > F.col("mem_req")).cast("double")).alias("over_request_share"),
    )


def unresolved_project_strings(unresolved: DataFrame) -> DataFrame:
    """Unresolvable raw project strings: runs, users and first start."""
    return unresolved.groupBy("project_name").agg(
        F.count_distinct("row_sha2").alias("runs"),
        F.count_distinct("user_name").alias("users"),
        F.min("start_time_gmt").alias("first_seen"),
    )


def alias_conflicts(catalog: DataFrame) -> DataFrame:
    """Aliases naming two or more project ids."""
    return (
        catalog.groupBy("alias")
        .agg(F.array_sort(F.collect_set("project_id")).alias("project_ids"))
        .withColumn("n_ids", F.size("project_ids"))
        .where(F.col("n_ids") >= 2)
    )


def project_runtime_report(resolved: DataFrame) -> DataFrame:
    """Per resolved project: runs, jobs, users and core-hours consumed.

    Resolved rows are unique per (row_sha2, project_name), so a project's
    distinct runs are its rows: counting them needs no distinct aggregate
    (each one multiplies the rows fed to the shuffle).
    """
    core_seconds = F.coalesce(F.col("job_run_time"), F.lit(0)) * F.coalesce(F.col("num_slots"), F.lit(1))
    return resolved.groupBy("project_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct(F.struct(*JOB_KEY)).alias("jobs"),
        F.count_distinct("user_name").alias("users"),
        (F.sum(core_seconds) / F.lit(3600.0)).alias("core_hours"),
    )


def approx_distinct_users_per_project(resolved: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per resolved project: HLL estimate of distinct users, exact run count.

    The HLL sketches merge across partitions, so memory per project is fixed
    (2^lg_k registers) however many users it has; small counts are exact.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_name", lg_k)).cast("double")
    rows = F.count(F.lit(1))  # resolved rows are unique per (row_sha2, project_name)
    return resolved.groupBy("project_name").agg(
        F.least(estimate, rows.cast("double")).alias("users_estimate"),
        rows.alias("exact_runs"),
    )


def runaway_jobs(jobs: DataFrame, cap_seconds: int) -> DataFrame:
    """Jobs whose mean runtime exceeds the plausibility cap."""
    return jobs.where(F.col("target_runtime") > cap_seconds).select(
        "job_description", "user_name", "project_name", "queue_name", "cluster_name", "job_run_time", "target_runtime"
    )


def runtime_drift(runs: DataFrame, trailing_days: int = 7, accuracy: int = 10_000) -> DataFrame:
    """Per cluster, queue and start day: runs, mean and p90 runtime, and the mean
    runtime's ratio to the mean of the previous ``trailing_days`` active days.

    Each run counts once.  The daily rows per (cluster, queue) are as many as
    the log has days, so the trailing window never holds a growing partition.
    """
    from pyspark.sql import Window

    daily = (
        one_row_per_run(runs.select("row_sha2", "cluster_name", "queue_name", "start_time_gmt", "job_run_time"))
        .groupBy("cluster_name", "queue_name", F.to_date("start_time_gmt").alias("start_date"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.avg("job_run_time").alias("mean_runtime"),
            F.percentile_approx("job_run_time", 0.9, accuracy).cast("double").alias("p90_runtime"),
        )
    )
    before = Window.partitionBy("cluster_name", "queue_name").orderBy("start_date").rowsBetween(-trailing_days, -1)
    return daily.withColumn("trailing_mean", F.avg("mean_runtime").over(before)).withColumn(
        "drift_ratio", F.try_divide(F.col("mean_runtime"), F.col("trailing_mean"))
    )
