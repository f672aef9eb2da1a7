"""Jobs over the job log: run selection, project resolution, log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobcast.operators import log_reports, runs
from jobcast.plans.workload import RuntimeWorkload


def eligible_runs(spark: SparkSession, root: str) -> DataFrame:
    """Tracked, successful batch runs on the studied clusters in the delivery window."""
    return RuntimeWorkload(spark, root).eligible


def alias_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Lowercase alias to project id pairs from the alias table and the registry."""
    return RuntimeWorkload(spark, root).catalog


def active_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Catalog aliases whose project id was used directly in the discovery window."""
    return RuntimeWorkload(spark, root).active


def resolve_projects(spark: SparkSession, root: str) -> DataFrame:
    """Eligible runs resolved to project ids, re-deliveries collapsed."""
    return RuntimeWorkload(spark, root).resolved


def job_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per job, written as a table: longest run, mean and spread of runtime."""
    return RuntimeWorkload(spark, root, persist=True).job_table


def unresolved_project_strings(spark: SparkSession, root: str) -> DataFrame:
    """Raw project strings of eligible runs that resolve to no project."""
    w = RuntimeWorkload(spark, root)
    return log_reports.unresolved_project_strings(runs.unresolved_runs(w.eligible, w.catalog, w.active))


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Aliases that name more than one project id."""
    return log_reports.alias_conflicts(RuntimeWorkload(spark, root).catalog)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Log rows delivered more than once, with copies and delivery-day span."""
    return log_reports.duplicate_deliveries(RuntimeWorkload(spark, root).tables.job_runs)


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day and cluster: rows that arrived after their finish day."""
    return log_reports.late_deliveries(RuntimeWorkload(spark, root).tables.job_runs)


def queue_runtime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster and queue: runs, failures, runtime and users of the whole log."""
    return log_reports.queue_runtime_summary(RuntimeWorkload(spark, root).tables.job_runs)


def queue_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """Daily submit-to-start waiting time per cluster and queue."""
    return log_reports.queue_wait_times(RuntimeWorkload(spark, root).tables.job_runs)


def approx_runtime_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate runtime percentiles per queue over the eligible runs."""
    return log_reports.approx_runtime_quantiles(RuntimeWorkload(spark, root).eligible)


def memory_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Per user: share of requested memory that eligible runs used."""
    return log_reports.memory_efficiency(RuntimeWorkload(spark, root).eligible)


def project_runtime_report(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved project: runs, jobs, users and core-hours in the window."""
    return log_reports.project_runtime_report(RuntimeWorkload(spark, root).resolved)


def approx_distinct_users_per_project(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved project: sketch estimate of distinct users, exact run count."""
    return log_reports.approx_distinct_users_per_project(RuntimeWorkload(spark, root).resolved)


def runtime_drift(spark: SparkSession, root: str) -> DataFrame:
    """Daily runtime per cluster and queue against its trailing seven active days."""
    return log_reports.runtime_drift(RuntimeWorkload(spark, root).tables.job_runs)


def runaway_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs whose mean runtime exceeds the 28-day plausibility cap."""
    w = RuntimeWorkload(spark, root)
    return log_reports.runaway_jobs(w.job_table, w.cfg.runtime_cap_seconds)


# --- Reference SQL (DuckDB dialect) -------------------------------------
# Plain, unoptimised statements of what the jobs above return, used by the
# tests to check the Spark plans.  Constants are the default Workload's.

_WINDOW = "year = 2024 AND month IN (1) AND day BETWEEN 1 AND {last}"
_STUDIED = (
    "job_description LIKE '%~%' AND cluster_name IN ('eu-hpc01', 'ap-cloud03') "
    "AND queue_name NOT IN ('interq', 'spotq') AND job_name NOT LIKE 'DCV%' AND job_exit_status = 'DONE'"
)

ELIGIBLE_RUNS_SQL = f"SELECT * FROM job_runs WHERE {_WINDOW.format(last=4)} AND {_STUDIED}"

ALIAS_CATALOG_SQL = """
SELECT DISTINCT project_id, alias FROM (
    SELECT project_id, lower(alias) AS alias FROM project_aliases
    UNION ALL
    SELECT project_id, lower(name) AS alias FROM project_registry
    WHERE length(trim(name)) > 0 AND length(project_id) = 6
) WHERE alias IS NOT NULL
"""

ACTIVE_ALIASES_SQL = f"""
WITH catalog AS ({ALIAS_CATALOG_SQL})
SELECT project_id, alias FROM catalog
WHERE project_id IN (
    SELECT split_part(project_name, '.', 1) FROM job_runs
    WHERE {_WINDOW.format(last=2)} AND {_STUDIED} AND length(split_part(project_name, '.', 1)) = 6
)
"""

_RESOLVED_TAIL = (
    "user_name, user_group, cluster_name, job_description, job_name, submit_time_gmt, start_time_gmt, "
    "finish_time_gmt, CAST(start_time AS DATE) AS start_date, queue_name, mem_req, num_slots, job_mem_usage, "
    "job_cmd, job_run_time, row_sha2"
)

RESOLVE_PROJECTS_SQL = f"""
WITH catalog AS ({ALIAS_CATALOG_SQL}),
active AS ({ACTIVE_ALIASES_SQL}),
elig AS ({ELIGIBLE_RUNS_SQL}),
alias_branch AS (
    SELECT c.project_id AS project_name, split_part(e.project_name, '.', 2) AS sub_str, {_RESOLVED_TAIL}
    FROM elig e LEFT JOIN catalog c ON split_part(e.project_name, '.', 1) = c.alias
    WHERE e.project_name IN (SELECT alias FROM active)
),
direct_branch AS (
    SELECT split_part(project_name, '.', 1) AS project_name, split_part(project_name, '.', 2) AS sub_str,
           {_RESOLVED_TAIL}
    FROM elig WHERE length(split_part(project_name, '.', 1)) = 6
)
SELECT * FROM alias_branch UNION SELECT * FROM direct_branch
"""

_RESOLVED_COLUMNS = (
    "project_name, sub_str, user_name, user_group, cluster_name, job_description, job_name, submit_time_gmt, "
    "start_time_gmt, finish_time_gmt, start_date, queue_name, mem_req, num_slots, job_mem_usage, job_cmd, "
    "job_run_time, row_sha2"
)

JOB_TABLE_SQL = f"""
WITH resolved AS ({RESOLVE_PROJECTS_SQL}),
ranked AS (
    SELECT *,
        avg(job_run_time) OVER w AS target_runtime,
        stddev_samp(job_run_time) OVER w AS STDEV_runtime,
        row_number() OVER (PARTITION BY job_description, user_name
                           ORDER BY job_run_time DESC NULLS LAST, row_sha2, project_name NULLS LAST) AS rn
    FROM resolved
    WINDOW w AS (PARTITION BY job_description, user_name)
)
SELECT {_RESOLVED_COLUMNS}, target_runtime, STDEV_runtime FROM ranked WHERE rn = 1
"""

UNRESOLVED_PROJECT_STRINGS_SQL = f"""
WITH resolved AS ({RESOLVE_PROJECTS_SQL}), elig AS ({ELIGIBLE_RUNS_SQL})
SELECT project_name, count(DISTINCT row_sha2) AS runs, count(DISTINCT user_name) AS users,
       min(start_time_gmt) AS first_seen
FROM elig WHERE row_sha2 NOT IN (SELECT row_sha2 FROM resolved)
GROUP BY project_name
"""

ALIAS_CONFLICTS_SQL = f"""
WITH catalog AS ({ALIAS_CATALOG_SQL})
SELECT alias, list_sort(list(DISTINCT project_id)) AS project_ids, CAST(count(DISTINCT project_id) AS INTEGER) AS n_ids
FROM catalog GROUP BY alias HAVING count(DISTINCT project_id) >= 2
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT row_sha2, count(*) AS copies, min(make_date(year, month, day)) AS first_delivery,
       max(make_date(year, month, day)) AS last_delivery
FROM job_runs GROUP BY row_sha2 HAVING count(*) >= 2
"""

LATE_DELIVERIES_SQL = """
SELECT make_date(year, month, day) AS delivery_date, cluster_name, count(*) AS rows,
       count(*) FILTER (WHERE make_date(year, month, day) > CAST(finish_time_gmt AS DATE)) AS late_rows,
       CAST(max(date_diff('day', CAST(finish_time_gmt AS DATE), make_date(year, month, day)))
            FILTER (WHERE make_date(year, month, day) > CAST(finish_time_gmt AS DATE)) AS INTEGER) AS max_days_late
FROM job_runs GROUP BY 1, 2
"""

_ONE_ROW_PER_RUN = "SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1"

QUEUE_RUNTIME_SUMMARY_SQL = f"""
SELECT cluster_name, queue_name, count(*) AS runs, count(*) FILTER (WHERE job_exit_status = 'EXIT') AS failed,
       avg(job_run_time) AS mean_runtime, max(job_run_time) AS max_runtime, count(DISTINCT user_name) AS users
FROM ({_ONE_ROW_PER_RUN}) GROUP BY cluster_name, queue_name
"""

QUEUE_WAIT_TIMES_SQL = f"""
SELECT cluster_name, queue_name, CAST(submit_time_gmt AS DATE) AS submit_date, count(*) AS runs,
       avg(date_diff('second', submit_time_gmt, start_time_gmt)) AS mean_wait,
       max(date_diff('second', submit_time_gmt, start_time_gmt)) AS max_wait
FROM ({_ONE_ROW_PER_RUN}) GROUP BY 1, 2, 3
"""

MEMORY_EFFICIENCY_SQL = f"""
WITH runs AS (
    SELECT * FROM ({ELIGIBLE_RUNS_SQL}) QUALIFY row_number() OVER (PARTITION BY row_sha2) = 1
)
SELECT user_name, count(*) AS runs, avg(job_mem_usage / mem_req) AS mean_usage_ratio,
       avg(CASE WHEN job_mem_usage > mem_req THEN 1.0 ELSE 0.0 END) AS over_request_share
FROM runs WHERE mem_req > 0 AND job_mem_usage IS NOT NULL GROUP BY user_name
"""

PROJECT_RUNTIME_REPORT_SQL = f"""
WITH resolved AS ({RESOLVE_PROJECTS_SQL})
SELECT project_name, count(DISTINCT row_sha2) AS runs,
       count(DISTINCT (job_description, user_name)) AS jobs, count(DISTINCT user_name) AS users,
       sum(coalesce(job_run_time, 0) * coalesce(num_slots, 1)) / 3600.0 AS core_hours
FROM resolved GROUP BY project_name
"""

RUNAWAY_JOBS_SQL = f"""
WITH jobs AS ({JOB_TABLE_SQL})
SELECT job_description, user_name, project_name, queue_name, cluster_name, job_run_time, target_runtime
FROM jobs WHERE target_runtime > 2419200
"""
