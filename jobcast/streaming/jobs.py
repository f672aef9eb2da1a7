"""Streaming jobs: clean run table, per-job statistics, daily runtime, tool sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobcast.config import DEFAULT, Workload
from jobcast.functions.text import sorted_set
from jobcast.operators.runs import JOB_KEY, eligible_runs
from jobcast.operators.tools import tool_events
from jobcast.sources.tables import JOB_RUNS, TOOL_LOG
from jobcast.streaming.sinks import append_updates, latest_rows, read_landing, use_disk_backed_state


def valid_run() -> Column:
    """A run can enter the run table: runtime known and non-negative, job key
    parts present, and finish not before start."""
    return (
        (F.col("job_run_time") >= 0)
        & F.col("job_description").isNotNull()
        & F.col("user_name").isNotNull()
        & (F.col("finish_time_gmt") >= F.col("start_time_gmt"))
    )


def start_log_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Ingest the job log into a deduplicated run table partitioned by delivery day.

    Valid rows are de-duplicated by row hash across all batches (state kept
    per hash) and appended to ``table``; rows failing ``valid_run`` are
    appended to ``quarantine``.  Both file sinks commit through their own
    checkpoint, so a restart neither loses nor repeats rows.
    """
    use_disk_backed_state(spark)
    runs = read_landing(spark, source, JOB_RUNS, max_files_per_trigger)
    ok = F.coalesce(valid_run(), F.lit(False))

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .partitionBy("year", "month", "day")
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start(path)

    accepted = start(runs.where(ok).dropDuplicates(["row_sha2"]), table, "accepted")
    rejected = start(runs.where(~ok), quarantine, "quarantine")
    return accepted, rejected


def start_job_stats(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    cfg: Workload = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-job runtime statistics of studied runs current as runs arrive.

    Every delivery day counts (late rows included); each row hash counts once.
    Count, mean, sample deviation and maximum are exact streaming aggregates
    whose state is one row per job.
    """
    use_disk_backed_state(spark)
    runs = eligible_runs(read_landing(spark, source, JOB_RUNS, max_files_per_trigger), cfg)
    stats = runs.dropDuplicates(["row_sha2"]).groupBy(*JOB_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("job_run_time").alias("mean_runtime"),
        F.stddev_samp("job_run_time").alias("stdev_runtime"),
        F.max("job_run_time").alias("max_runtime"),
        F.max("start_time_gmt").alias("last_start"),
    )
    writer = stats.writeStream.outputMode("update").foreachBatch(append_updates(table)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_daily_runtime(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Daily run counts and mean runtime per cluster and queue, by start day.

    A late row updates the day its run started; the state is one row per
    (day, cluster, queue), so it stays small however late rows arrive.
    """
    use_disk_backed_state(spark)
    runs = read_landing(spark, source, JOB_RUNS, max_files_per_trigger).dropDuplicates(["row_sha2"])
    daily = runs.groupBy(F.to_date("start_time_gmt").alias("start_date"), "cluster_name", "queue_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("job_exit_status") == "DONE", 1)).alias("done_runs"),
        F.avg("job_run_time").alias("mean_runtime"),
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(append_updates(table)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_tool_sets(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    cfg: Workload = DEFAULT,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain per-job tool and vendor sets as tool-use events arrive.

    Sets absorb repeats, so no de-duplication state is needed.
    """
    use_disk_backed_state(spark)
    log = read_landing(spark, source, TOOL_LOG, max_files_per_trigger)
    window = (F.col("year") == cfg.tool_year) & F.col("month").isin(*cfg.tool_months)
    sets = tool_events(log.where(window), cfg).groupBy("user_name", "job_description").agg(
        sorted_set(F.col("tool")).alias("tool"), sorted_set(F.col("vendor")).alias("vendor")
    )
    writer = sets.writeStream.outputMode("update").foreachBatch(append_updates(table)).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def job_stats_table(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Current per-job statistics from the job-stats update table."""
    return latest_rows(spark, table, JOB_KEY, snapshot).select(
        *JOB_KEY, "runs", "mean_runtime", "stdev_runtime", "max_runtime", "last_start"
    )


def daily_runtime_table(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Current daily runtime rows from the daily-runtime update table."""
    return latest_rows(spark, table, ("start_date", "cluster_name", "queue_name"), snapshot).select(
        "start_date", "cluster_name", "queue_name", "runs", "done_runs", "mean_runtime"
    )


def tool_sets_table(spark: SparkSession, table: str, snapshot: str | None = None) -> DataFrame:
    """Current per-job tool and vendor sets from the tool-sets update table."""
    return latest_rows(spark, table, ("user_name", "job_description"), snapshot).select(
        "user_name", "job_description", "tool", "vendor"
    )
