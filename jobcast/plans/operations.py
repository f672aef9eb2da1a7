"""Jobs for those who run the cluster: run history, failures, load, bills and kinds of command."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.config import DEFAULT
from jobcast.operators import history, spelling, templates, usage
from jobcast.operators.log_reports import one_row_per_run
from jobcast.operators.users import latest_snapshot
from jobcast.plans.log import ALIAS_CATALOG_SQL, UNRESOLVED_PROJECT_STRINGS_SQL, unresolved_project_strings
from jobcast.plans.workload import RuntimeWorkload
from jobcast.sources import Tables
from jobcast.workspace import Workspace


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """What earlier runs of the same job and user had shown when each run was submitted."""
    runs = history.studied_runs(Tables(spark, root).job_runs, DEFAULT).select(
        "row_sha2", "job_description", "user_name", "submit_time_gmt", "finish_time_gmt", "job_exit_status", "job_run_time")
    return history.run_history(runs, DEFAULT).drop("finish_time_gmt", "job_exit_status", "job_run_time")


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken series of failed runs per tracked job, what they cost, and the run that ended each."""
    runs = Tables(spark, root).job_runs.where(F.col("job_description").contains(DEFAULT.tracked_marker))
    return history.failure_streaks(one_row_per_run(runs))


def hourly_slot_usage(spark: SparkSession, root: str) -> DataFrame:
    """Average and peak slots in use per cluster and hour."""
    return usage.hourly_slot_usage(one_row_per_run(Tables(spark, root).job_runs))


def team_compute_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Compute used by each manager's whole organisation, through all levels of reporting."""
    tables = Tables(spark, root)
    return usage.team_compute_rollup(latest_snapshot(tables.staff_directory), one_row_per_run(tables.job_runs), Workspace(spark))


def compute_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """Monthly core hours per project and unit; every run is charged once."""
    work = RuntimeWorkload(spark, root)
    return usage.compute_chargeback(one_row_per_run(work.tables.job_runs), work.catalog, work.tables.staff_directory)


def alias_suggestions(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Known aliases that are spelled almost like project strings which resolve to nothing."""
    unresolved = Workspace(spark).write(unresolved_project_strings(spark, root), "unresolved")
    return spelling.alias_suggestions(unresolved, RuntimeWorkload(spark, root).catalog, max_distance)


def command_templates(spark: SparkSession, root: str, min_share: float = 0.01, workspace: Workspace | None = None) -> DataFrame:
    """How often and how long each kind of command runs.

    The template of every run is written to the workspace as ``run_templates``.
    """
    runs = one_row_per_run(Tables(spark, root).job_runs.select("row_sha2", "user_name", "job_cmd", "job_run_time"))
    by_run = templates.command_templates(runs, min_share).select("row_sha2", "user_name", "job_run_time", "template")
    written = (workspace or Workspace(spark)).write(by_run, "run_templates")
    return written.groupBy("template").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("user_name").alias("users"), F.avg("job_run_time").alias("mean_runtime"))


# --- Reference SQL (DuckDB dialect) -------------------------------------
_RUNS = "SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1"

RUN_HISTORY_SQL = f"""
WITH runs AS (
    SELECT * FROM ({_RUNS})
    WHERE job_description LIKE '%~%' AND cluster_name IN ('eu-hpc01', 'ap-cloud03')
      AND queue_name NOT IN ('interq', 'spotq') AND job_name NOT LIKE 'DCV%'
),
done AS (SELECT * FROM runs WHERE job_exit_status = 'DONE' AND job_run_time IS NOT NULL),
by_job AS (
    SELECT r.row_sha2, count(*) AS n, avg(e.job_run_time) AS mean, stddev_samp(e.job_run_time) AS spread,
           first(e.job_run_time ORDER BY e.finish_time_gmt DESC, e.row_sha2) AS last_runtime
    FROM runs r JOIN done e ON e.job_description = r.job_description AND e.user_name IS NOT DISTINCT FROM r.user_name
        AND e.submit_time_gmt < r.submit_time_gmt AND e.finish_time_gmt < r.submit_time_gmt
    GROUP BY r.row_sha2
),
by_user AS (
    SELECT r.row_sha2, avg(e.job_run_time) AS mean
    FROM runs r JOIN done e ON e.user_name = r.user_name
        AND e.submit_time_gmt < r.submit_time_gmt AND e.finish_time_gmt < r.submit_time_gmt
    GROUP BY r.row_sha2
)
SELECT r.row_sha2, r.job_description, r.user_name, r.submit_time_gmt, coalesce(j.n, 0) AS job_runs_before,
       j.mean AS job_mean_before, j.spread AS job_stdev_before, j.last_runtime, u.mean AS user_mean_before
FROM runs r LEFT JOIN by_job j USING (row_sha2) LEFT JOIN by_user u USING (row_sha2)
"""

FAILURE_STREAKS_SQL = f"""
WITH runs AS (SELECT * FROM ({_RUNS}) WHERE job_description LIKE '%~%'),
placed AS (
    SELECT *, row_number() OVER job AS place, row_number() OVER status AS place_of_status,
           lead(row_sha2) OVER job AS next_run
    FROM runs
    WINDOW job AS (PARTITION BY job_description, user_name ORDER BY submit_time_gmt, row_sha2),
           status AS (PARTITION BY job_description, user_name, job_exit_status = 'EXIT' ORDER BY submit_time_gmt, row_sha2)
)
SELECT job_description, user_name, first(row_sha2 ORDER BY place) AS first_failure, min(submit_time_gmt) AS first_submit,
       count(*) AS failures, sum(coalesce(job_run_time, 0) * coalesce(num_slots, 1)) / 3600.0 AS core_hours,
       last(next_run ORDER BY place) AS recovered_by
FROM placed WHERE job_exit_status = 'EXIT' GROUP BY job_description, user_name, place - place_of_status
"""

HOURLY_SLOT_USAGE_SQL = f"""
WITH runs AS (
    SELECT cluster_name, start_time_gmt AS s, finish_time_gmt AS f, greatest(coalesce(num_slots, 1), 1) AS slots, row_sha2
    FROM ({_RUNS}) WHERE finish_time_gmt > start_time_gmt
),
parts AS (
    SELECT cluster_name, hour, slots, row_sha2, greatest(s, hour) AS s, least(f, hour + INTERVAL 1 HOUR) AS f
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), f, INTERVAL 1 HOUR)) AS hour FROM runs) WHERE hour < f
),
levels AS (
    SELECT a.cluster_name, a.hour, a.row_sha2, sum(b.slots) AS held
    FROM parts a JOIN parts b ON a.cluster_name = b.cluster_name AND a.hour = b.hour AND b.s <= a.s AND b.f > a.s
    GROUP BY ALL
)
SELECT p.cluster_name, p.hour, count(*) AS runs, sum(p.slots * date_diff('microsecond', p.s, p.f) / 3600000000.0) AS slot_hours,
       CAST(max(l.held) AS BIGINT) AS peak_slots
FROM parts p JOIN levels l ON p.cluster_name = l.cluster_name AND p.hour = l.hour AND p.row_sha2 = l.row_sha2 GROUP BY ALL
"""

TEAM_COMPUTE_ROLLUP_SQL = f"""
WITH RECURSIVE staff AS (
    SELECT user_name, directmanagerid AS boss FROM staff_directory WHERE ingested_at = (SELECT max(ingested_at) FROM staff_directory)
),
walk(manager, member, steps) AS (
    SELECT DISTINCT boss, boss, 0 FROM staff WHERE boss IS NOT NULL
    UNION
    SELECT manager, user_name, steps + 1 FROM walk JOIN staff ON boss = member WHERE steps < 30
),
team AS (SELECT manager, member, min(steps) AS steps FROM walk GROUP BY manager, member),
used AS (
    SELECT user_name, count(*) AS runs, sum(coalesce(job_run_time, 0) * coalesce(num_slots, 1)) AS core_seconds
    FROM ({_RUNS}) GROUP BY user_name
)
SELECT manager, (SELECT count(DISTINCT user_name) FROM staff WHERE boss = manager) AS direct_reports, count(*) AS people,
       max(steps) AS levels, CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs, coalesce(sum(core_seconds), 0) / 3600.0 AS core_hours
FROM team LEFT JOIN used ON member = user_name GROUP BY manager
"""

COMPUTE_CHARGEBACK_SQL = f"""
WITH catalog AS ({ALIAS_CATALOG_SQL}),
runs AS (
    SELECT *, split_part(project_name, '.', 1) AS start, coalesce(job_run_time, 0) * coalesce(num_slots, 1) / 3600.0 AS core_hours
    FROM ({_RUNS})
),
charged AS (
    SELECT r.*, CASE WHEN c.project_id IS NOT NULL THEN c.project_id WHEN length(start) = 6 THEN start END AS charged_id,
           count(*) OVER (PARTITION BY row_sha2) AS shares
    FROM runs r LEFT JOIN catalog c ON lower(start) = c.alias
)
SELECT CAST(date_trunc('month', start_time_gmt) AS DATE) AS month, charged_id AS project_id, d.bl, d.pl,
       count(*) AS runs, sum(core_hours / shares) AS core_hours
FROM charged c LEFT JOIN staff_directory d ON d.user_name = c.user_name AND d.ingested_at = (
    SELECT max(ingested_at) FROM staff_directory e WHERE e.user_name = c.user_name AND e.ingested_at <= c.submit_time_gmt)
GROUP BY ALL
"""

ALIAS_SUGGESTIONS_SQL = f"""
WITH aliases AS (SELECT alias, list_sort(list(DISTINCT project_id)) AS project_ids FROM ({ALIAS_CATALOG_SQL}) GROUP BY alias)
SELECT project_name, alias, CAST(levenshtein(lower(split_part(project_name, '.', 1)), alias) AS INTEGER) AS distance, project_ids, runs
FROM ({UNRESOLVED_PROJECT_STRINGS_SQL}), aliases
WHERE levenshtein(lower(split_part(project_name, '.', 1)), alias) <= 2
"""

COMMAND_TEMPLATES_SQL = f"""
WITH runs AS (
    SELECT *, list_filter(regexp_split_to_array(job_cmd, '[ \\t\\n\\r]+'), lambda w: w <> '') AS words FROM ({_RUNS}) WHERE job_cmd IS NOT NULL
),
common AS (
    SELECT word FROM (SELECT unnest(list_distinct(words)) AS word FROM runs)
    GROUP BY word HAVING count(*) >= 0.01 * (SELECT count(*) FROM runs)
),
placed AS (SELECT row_sha2, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM runs),
masked AS (
    SELECT row_sha2, place, coalesce(c.word, '<*>') AS shown, c.word IS NULL AS hidden,
           lag(c.word IS NULL, 1, false) OVER (PARTITION BY row_sha2 ORDER BY place) AS hidden_before
    FROM placed p LEFT JOIN common c ON p.word = c.word
),
shown AS (SELECT row_sha2, string_agg(shown, ' ' ORDER BY place) AS template FROM masked WHERE NOT (hidden AND hidden_before) GROUP BY row_sha2)
SELECT coalesce(template, '') AS template, count(*) AS runs, count(DISTINCT user_name) AS users, avg(job_run_time) AS mean_runtime
FROM runs LEFT JOIN shown USING (row_sha2) GROUP BY ALL
"""
