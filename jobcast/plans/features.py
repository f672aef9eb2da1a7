"""Feature jobs: the project, user and tool halves of the model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.functions.text import tokenize
from jobcast.operators import projects, tools, users
from jobcast.operators.runs import JOB_KEY
from jobcast.plans.log import JOB_TABLE_SQL
from jobcast.plans.workload import RuntimeWorkload
from jobcast.workspace import Workspace


def milestone_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per project and forecast date: published milestone classes and revisions."""
    return RuntimeWorkload(spark, root).calendar


def asof_milestone(spark: SparkSession, root: str) -> DataFrame:
    """Each job's most recent milestone calendar entry on or before its start."""
    return RuntimeWorkload(spark, root).jobs_with_milestone.select(
        "job_description", "user_name", "row_sha2", "project_name", "start_date", *projects.MILESTONE_COLUMNS
    )


def project_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Published master data of real portfolios with length in weeks."""
    return RuntimeWorkload(spark, root).attributes


def project_features(spark: SparkSession, root: str, workspace: Workspace | None = None) -> DataFrame:
    """Jobs with label, spread, milestone state at start and project attributes.

    The result is written as a table.  Feature jobs given the same
    ``workspace`` write the job table once and share it.
    """
    w = RuntimeWorkload(spark, root, persist=True, workspace=workspace)
    return w.workspace.write(w.project_features, "project_features")


def milestone_phase_runtime(spark: SparkSession, root: str) -> DataFrame:
    """Job runtime by the milestone class in force when the job started."""
    return projects.milestone_phase_runtime(RuntimeWorkload(spark, root).jobs_with_milestone)


def user_skill_sets(spark: SparkSession, root: str) -> DataFrame:
    """Skills and job classes of each job-running user."""
    return RuntimeWorkload(spark, root).skill_sets


def latest_directory(spark: SparkSession, root: str) -> DataFrame:
    """Newest-snapshot directory entries of job-running users."""
    return RuntimeWorkload(spark, root).latest_directory


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Newest directory entry plus allocation skills and classes per user."""
    return RuntimeWorkload(spark, root).profiles


def daily_mean_runtime(spark: SparkSession, root: str) -> DataFrame:
    """Mean job runtime per project, user and start day."""
    return RuntimeWorkload(spark, root).daily_mean


def rolling_runtime_mean(spark: SparkSession, root: str) -> DataFrame:
    """Seven-active-day moving average of daily mean runtime."""
    return RuntimeWorkload(spark, root).rolling


def user_features(spark: SparkSession, root: str, workspace: Workspace | None = None) -> DataFrame:
    """Jobs with user profile, skills and runtime trend, written as a table."""
    w = RuntimeWorkload(spark, root, persist=True, workspace=workspace)
    return w.workspace.write(w.user_features, "user_features")


def directory_leavers(spark: SparkSession, root: str) -> DataFrame:
    """Users missing from the newest directory snapshot."""
    return users.directory_leavers(RuntimeWorkload(spark, root).tables.staff_directory)


def directory_changes(spark: SparkSession, root: str) -> DataFrame:
    """Moves of city, country, site or status between directory snapshots."""
    return users.directory_changes(RuntimeWorkload(spark, root).tables.staff_directory)


def tool_events(spark: SparkSession, root: str) -> DataFrame:
    """Tool-use events of tracked jobs parsed into vendor and tool."""
    return RuntimeWorkload(spark, root).tool_events


def tool_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tools and vendors per user and job description."""
    return RuntimeWorkload(spark, root).tool_sets


def tool_features(spark: SparkSession, root: str, workspace: Workspace | None = None) -> DataFrame:
    """Jobs with the tools and vendors they were observed to use, written as a table."""
    w = RuntimeWorkload(spark, root, persist=True, workspace=workspace)
    return w.workspace.write(w.tool_features, "tool_features")


def tool_vendor_usage(spark: SparkSession, root: str) -> DataFrame:
    """Monthly events, users and tracked jobs per vendor and tool."""
    w = RuntimeWorkload(spark, root)
    return tools.tool_vendor_usage(w.tables.tool_log, w.cfg)


def tool_labels(spark: SparkSession, root: str) -> DataFrame:
    """Canonical label of each job's observed tool set."""
    return tools.tool_labels(RuntimeWorkload(spark, root).tool_features)


def command_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each job's command line split into words."""
    return RuntimeWorkload(spark, root).job_table.select(*JOB_KEY, tokenize(F.col("job_cmd")).alias("tokens"))


# --- Reference SQL (DuckDB dialect) -------------------------------------

_ATTRS = (
    "project_mag_code, project_life_cycle, project_type, pf_product_type, pf_product_group_name, complexity_code, "
    "ifrs_type, ifrs_code, technology, pf_segment_name, pf_level_6"
)

MILESTONE_CALENDAR_SQL = """
WITH mapped AS (
    SELECT p.project_id, p.design_revision_code, p.actual_date, p.forecast_date, m.milestone_code_mapping
    FROM project_plan p
    JOIN milestone_map m ON (p.milestone_code = m.milestone_code OR p.phase_gate_milestone_code = m.milestone_code)
    WHERE p.version_code = 'Published'
      AND (p.milestone_code IS NOT NULL OR p.phase_gate_milestone_code IS NOT NULL)
),
kept AS (
    SELECT * FROM mapped
    QUALIFY row_number() OVER (PARTITION BY actual_date, project_id, milestone_code_mapping
                               ORDER BY forecast_date NULLS LAST, design_revision_code NULLS LAST) = 1
)
SELECT project_id, forecast_date,
       list_sort(list(milestone_code_mapping)) AS milestone_code_mapping,
       coalesce(list_sort(list(DISTINCT design_revision_code) FILTER (WHERE design_revision_code IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS design_revision_code
FROM kept GROUP BY project_id, forecast_date
"""

_JOBS_WITH_MILESTONE = f"""
WITH jobs AS ({JOB_TABLE_SQL}), cal AS ({MILESTONE_CALENDAR_SQL}),
ranked AS (
    SELECT jobs.*, c.forecast_date AS milestone_forecast_date, c.milestone_code_mapping, c.design_revision_code,
           row_number() OVER (PARTITION BY jobs.job_description, jobs.user_name
                              ORDER BY c.forecast_date DESC NULLS LAST) AS rn
    FROM jobs LEFT JOIN cal c ON jobs.project_name = c.project_id AND c.forecast_date <= jobs.start_date
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

ASOF_MILESTONE_SQL = f"""
SELECT job_description, user_name, row_sha2, project_name, start_date, milestone_forecast_date,
       milestone_code_mapping, design_revision_code
FROM ({_JOBS_WITH_MILESTONE})
"""

PROJECT_ATTRIBUTES_SQL = f"""
SELECT project_id, {_ATTRS}, CAST(date_diff('week', start_date, finish_date) AS BIGINT) AS project_length
FROM projects
WHERE version_code = 'Published' AND project_id <> '000000'
  AND pf_product_group_name NOT IN ('Internal Tools', 'The Internal Tools', 'Demo Portfolio', 'Archive')
"""

PROJECT_FEATURES_SQL = f"""
SELECT j.*, {', '.join('a.' + c.strip() for c in _ATTRS.split(','))}, a.project_length
FROM ({_JOBS_WITH_MILESTONE}) j LEFT JOIN ({PROJECT_ATTRIBUTES_SQL}) a ON j.project_name = a.project_id
"""

MILESTONE_PHASE_RUNTIME_SQL = f"""
WITH ex AS (
    SELECT unnest(CASE WHEN len(list_distinct(a.milestone_code_mapping)) > 0
                       THEN list_distinct(a.milestone_code_mapping) ELSE [NULL] END) AS milestone_class,
           j.target_runtime
    FROM ({_JOBS_WITH_MILESTONE}) a
    JOIN ({JOB_TABLE_SQL}) j ON a.job_description = j.job_description AND a.user_name IS NOT DISTINCT FROM j.user_name
)
SELECT milestone_class, count(*) AS jobs, avg(target_runtime) AS mean_runtime,
       CAST(quantile_disc(target_runtime, 0.5) AS DOUBLE) AS median_runtime
FROM ex GROUP BY milestone_class
"""

_JOB_USERS = f"SELECT DISTINCT user_name FROM ({JOB_TABLE_SQL}) WHERE user_name IS NOT NULL"

USER_SKILL_SETS_SQL = f"""
SELECT user_name,
       list_sort(list(DISTINCT skills), 'ASC', 'NULLS LAST') AS user_skills,
       list_sort(list(DISTINCT job_classification), 'ASC', 'NULLS LAST') AS job_class
FROM allocations WHERE user_name IN ({_JOB_USERS}) GROUP BY user_name
"""

LATEST_DIRECTORY_SQL = f"""
SELECT * FROM staff_directory
WHERE ingested_at = (SELECT max(ingested_at) FROM staff_directory) AND user_name IN ({_JOB_USERS})
"""

_PROFILE = "bl, pl, mag, city, country, directmanagerid, sitecode, identitystatus, identitytype"

USER_PROFILES_SQL = f"""
SELECT d.user_name, {', '.join('d.' + c.strip() for c in _PROFILE.split(','))}, s.user_skills, s.job_class
FROM ({LATEST_DIRECTORY_SQL}) d LEFT JOIN ({USER_SKILL_SETS_SQL}) s ON d.user_name = s.user_name
"""

DAILY_MEAN_RUNTIME_SQL = f"""
SELECT project_name, user_name, start_date, avg(job_run_time) AS avg_runtime_per_day_for_user, count(*) AS jobs
FROM ({JOB_TABLE_SQL}) GROUP BY project_name, user_name, start_date
"""

ROLLING_RUNTIME_MEAN_SQL = f"""
SELECT project_name, user_name, start_date, avg_runtime_per_day_for_user,
       avg(avg_runtime_per_day_for_user) OVER (PARTITION BY project_name, user_name ORDER BY start_date
                                              ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_average
FROM ({DAILY_MEAN_RUNTIME_SQL})
"""

USER_FEATURES_SQL = f"""
SELECT j.project_name, j.user_name, j.job_description, j.submit_time_gmt, j.job_mem_usage, j.row_sha2,
       {', '.join('p.' + c.strip() for c in _PROFILE.split(','))}, p.user_skills, p.job_class, r.moving_average
FROM ({JOB_TABLE_SQL}) j
LEFT JOIN ({USER_PROFILES_SQL}) p ON j.user_name = p.user_name
LEFT JOIN ({ROLLING_RUNTIME_MEAN_SQL}) r
       ON j.project_name = r.project_name AND j.user_name = r.user_name AND j.start_date = r.start_date
"""

DIRECTORY_LEAVERS_SQL = """
SELECT user_name, max(ingested_at) AS last_seen, arg_max(identitystatus, ingested_at) AS last_status
FROM staff_directory GROUP BY user_name
HAVING max(ingested_at) < (SELECT max(ingested_at) FROM staff_directory)
"""

DIRECTORY_CHANGES_SQL = """
WITH w AS (
    SELECT user_name, ingested_at, city, country, identitystatus, sitecode,
           lag(ingested_at) OVER p AS previous_ingested_at, lag(city) OVER p AS pc, lag(country) OVER p AS pco,
           lag(identitystatus) OVER p AS ps, lag(sitecode) OVER p AS psi
    FROM staff_directory WINDOW p AS (PARTITION BY user_name ORDER BY ingested_at)
),
c AS (
    SELECT user_name, ingested_at, previous_ingested_at,
           list_filter([CASE WHEN city IS DISTINCT FROM pc THEN 'city' END,
                        CASE WHEN country IS DISTINCT FROM pco THEN 'country' END,
                        CASE WHEN identitystatus IS DISTINCT FROM ps THEN 'identitystatus' END,
                        CASE WHEN sitecode IS DISTINCT FROM psi THEN 'sitecode' END], lambda x: x IS NOT NULL) AS changed
    FROM w WHERE previous_ingested_at IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0
"""

TOOL_EVENTS_SQL = """
SELECT user_name, job_description, split_part(package, '-', 1) AS vendor, split_part(package, '-', 2) AS tool
FROM tool_log
WHERE year = 2024 AND month IN (1) AND job_description LIKE '%~%' AND package LIKE '%-%'
"""

TOOL_SETS_SQL = f"""
SELECT user_name, job_description, list_sort(list(DISTINCT tool)) AS tool, list_sort(list(DISTINCT vendor)) AS vendor
FROM ({TOOL_EVENTS_SQL}) GROUP BY user_name, job_description
"""

TOOL_FEATURES_SQL = f"""
SELECT j.project_name, j.user_name, j.job_description, j.job_cmd, j.row_sha2, t.tool, t.vendor
FROM ({JOB_TABLE_SQL}) j
LEFT JOIN ({TOOL_SETS_SQL}) t ON j.job_description = t.job_description AND j.user_name = t.user_name
"""

TOOL_VENDOR_USAGE_SQL = """
SELECT year, month, lower(trim(split_part(package, '-', 1))) AS vendor, lower(trim(split_part(package, '-', 2))) AS tool,
       count(*) AS uses, count(DISTINCT user_name) AS users,
       count(DISTINCT (user_name, job_description)) FILTER (WHERE job_description LIKE '%~%') AS jobs
FROM tool_log WHERE package LIKE '%-%' GROUP BY 1, 2, 3, 4
"""

TOOL_LABELS_SQL = f"""
SELECT job_description, user_name,
       array_to_string(list_sort(list_distinct(list_transform(tool, lambda t: replace(t, ' ', '')))), '@') AS tool_list
FROM ({TOOL_FEATURES_SQL}) WHERE tool IS NOT NULL
"""

COMMAND_TOKENS_SQL = f"""
SELECT job_description, user_name, regexp_extract_all(job_cmd, '[\\p{{L}}\\p{{Nl}}\\p{{No}}]{{2,}}') AS tokens
FROM ({JOB_TABLE_SQL})
"""
