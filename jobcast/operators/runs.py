"""Job-log operators: run selection, project resolution and the job table.

A *run* is one row of the job log, identified by ``row_sha2`` (re-delivered
rows share it and are identical).  A *job* is every run sharing
``(job_description, user_name)``; the job table keeps one row per job, its
longest run, with the mean and spread of runtime over all its runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.text import first_segment, second_segment

JOB_KEY = ("job_description", "user_name")

# Columns of a resolved run, in output order.
RESOLVED_COLUMNS = (
    "project_name",
    "sub_str",
    "user_name",
    "user_group",
    "cluster_name",
    "job_description",
    "job_name",
    "submit_time_gmt",
    "start_time_gmt",
    "finish_time_gmt",
    "start_date",
    "queue_name",
    "mem_req",
    "num_slots",
    "job_mem_usage",
    "job_cmd",
    "job_run_time",
    "row_sha2",
)


def eligible_runs(runs: DataFrame, cfg: Workload) -> DataFrame:
    """Tracked, successful batch runs on the studied clusters.

    A NULL in any tested column drops the run; all comparisons are exact.
    The caller applies the delivery window (see ``Tables.job_log_window``).
    """
    return runs.where(
        F.col("job_description").contains(cfg.tracked_marker)
        & F.col("cluster_name").isin(*cfg.clusters)
        & ~F.col("queue_name").isin(*cfg.excluded_queues)
        & ~F.col("job_name").startswith(cfg.excluded_job_prefix)
        & (F.col("job_exit_status") == cfg.done_status)
    )


def registry_aliases(registry: DataFrame) -> DataFrame:
    """Registry names usable as aliases: non-blank, with a six-character id.

    Names are lowercased but not trimmed.
    """
    return registry.where((F.length(F.trim("name")) > 0) & (F.length("project_id") == 6)).select(
        "project_id", F.lower("name").alias("alias")
    )


def alias_catalog(aliases: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (project_id, alias) pairs from the alias table and the registry.

    Aliases are lowercased; registry names enter as ``registry_aliases``.
    """
    from_aliases = aliases.select("project_id", F.lower("alias").alias("alias"))
    return from_aliases.unionByName(registry_aliases(registry)).where(F.col("alias").isNotNull()).distinct()


def direct_project_ids(runs: DataFrame) -> DataFrame:
    """Distinct six-character first segments of the runs' project strings."""
    seg = first_segment(F.col("project_name"))
    return runs.select(seg.alias("project_id")).where(F.length("project_id") == 6).distinct()


def active_aliases(catalog: DataFrame, discovery_runs: DataFrame) -> DataFrame:
    """Catalog pairs whose project id some discovery run used directly."""
    return catalog.join(direct_project_ids(discovery_runs), "project_id", "left_semi")


def mark_resolution(runs: DataFrame, catalog: DataFrame, active: DataFrame) -> DataFrame:
    """Attach to each run the project ids it resolves to, as ``_ids``.

    Direct branch: a first segment of six characters is itself the id.
    Alias branch: a run whose whole project string is an active alias takes
    the id of every catalog pair whose alias equals its first segment (NULL
    when there is none).  ``_ids`` is empty for a run in neither branch.

    Both lookups are joins against alias-sized tables, so one scan of the log
    serves both branches.
    """
    active_names = active.select(F.col("alias").alias("_active_alias")).distinct().withColumn("_is_alias", F.lit(True))
    ids_by_alias = catalog.groupBy(F.col("alias").alias("_seg")).agg(F.collect_set("project_id").alias("_alias_ids"))
    marked = (
        runs.withColumn("_seg", first_segment(F.col("project_name")))
        .join(active_names, F.col("project_name") == F.col("_active_alias"), "left")
        .join(ids_by_alias, "_seg", "left")
    )
    direct = F.when(F.length("_seg") == 6, F.array("_seg")).otherwise(F.array().cast("array<string>"))
    via_alias = F.when(
        F.col("_is_alias"), F.coalesce(F.col("_alias_ids"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.array().cast("array<string>"))
    return marked.withColumn("_ids", F.concat(direct, via_alias)).drop("_active_alias", "_is_alias", "_alias_ids")


def resolve_projects(runs: DataFrame, catalog: DataFrame, active: DataFrame) -> DataFrame:
    """Eligible runs with their raw project string resolved to project ids.

    One row per distinct (run, project id): a re-delivered run collapses, a
    run whose alias names two projects gives two rows, and unresolvable runs
    are dropped.  Rows sharing ``row_sha2`` are identical, so the distinct is
    keyed on (row_sha2, project_name) rather than on every column.
    """
    marked = mark_resolution(runs, catalog, active)
    resolved = (
        marked.select("*", F.explode("_ids").alias("_project"))
        .withColumn("sub_str", second_segment(F.col("project_name")))
        .withColumn("project_name", F.col("_project"))
        .withColumn("start_date", F.to_date("start_time"))
        .select(*RESOLVED_COLUMNS)
    )
    return resolved.dropDuplicates(["row_sha2", "project_name"])


def unresolved_runs(runs: DataFrame, catalog: DataFrame, active: DataFrame) -> DataFrame:
    """Eligible runs that resolve to no project."""
    return mark_resolution(runs, catalog, active).where(F.size("_ids") == 0).drop("_seg", "_ids")


def job_table(resolved: DataFrame) -> DataFrame:
    """One row per job: its longest run plus runtime mean and sample deviation.

    The longest run is the greatest runtime (NULL last), ties to the smallest
    row_sha2, then the smallest project (NULL last).  It is picked by a
    ``min`` over an ordering struct, which aggregates partially before the
    shuffle, so a job with very many runs never lands whole on one task.
    """
    runtime = F.col("job_run_time")
    order_key = F.struct(
        runtime.isNull().alias("k1"),
        (-F.coalesce(runtime, F.lit(0))).alias("k2"),
        F.col("row_sha2").alias("k3"),
        F.col("project_name").isNull().alias("k4"),
        F.coalesce(F.col("project_name"), F.lit("")).alias("k5"),
        F.struct(*RESOLVED_COLUMNS).alias("run"),
    )
    return resolved.groupBy(*JOB_KEY).agg(
        F.min(order_key).alias("_longest"),
        F.avg(runtime).alias("target_runtime"),
        F.stddev_samp(runtime).alias("STDEV_runtime"),
    ).select("_longest.run.*", "target_runtime", "STDEV_runtime")
