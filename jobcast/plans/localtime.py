"""Local-time jobs: submit times in the user's city and office-hour periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.operators import localtime
from jobcast.plans.features import USER_FEATURES_SQL
from jobcast.plans.log import JOB_TABLE_SQL
from jobcast.plans.workload import RuntimeWorkload


def recent_submissions(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    """Jobs of located users submitted in the last ``days`` days, in half-hour slots.

    ``as_of`` defaults to the latest submit time of the job table.
    """
    w = RuntimeWorkload(spark, root, persist=True)
    cutoff = as_of if as_of is not None else w.job_table.select(F.max("submit_time_gmt")).scalar()
    return localtime.recent_submissions(w.user_features, cutoff, days).select(
        "job_description", "user_name", "city", "country", "submit_slot"
    )


def local_submit_time(spark: SparkSession, root: str) -> DataFrame:
    """Each job's UTC submit time as wall-clock time in its user's city."""
    w = RuntimeWorkload(spark, root, persist=True)
    return localtime.attach_local_time(w.user_features, w.tables.city_zones).select(
        "job_description", "user_name", "city", "country", "timezone", "local_submit_time"
    )


def office_hours_of_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Office-hour period of each job's local submit time."""
    w = RuntimeWorkload(spark, root, persist=True)
    local = localtime.attach_local_time(w.user_features, w.tables.city_zones)
    return localtime.with_office_hours(local).select(
        "job_description", "user_name", "local_submit_time", "office_hours"
    )


def office_hour_runtime_profile(spark: SparkSession, root: str) -> DataFrame:
    """Jobs, mean runtime and long jobs per local office-hour period of submission."""
    w = RuntimeWorkload(spark, root, persist=True)
    periods = localtime.with_office_hours(localtime.attach_local_time(w.user_features, w.tables.city_zones))
    return localtime.office_hour_runtime_profile(periods, w.job_table)


# --- Reference SQL (DuckDB dialect) -------------------------------------
_LOCAL = f"""
SELECT u.*, z.timezone,
       CAST(timezone(z.timezone, timezone('UTC', u.submit_time_gmt)) AS TIMESTAMP) AS local_submit_time
FROM ({USER_FEATURES_SQL}) u LEFT JOIN city_zones z ON u.city = z.city AND u.country = z.country
"""

LOCAL_SUBMIT_TIME_SQL = f"""
SELECT job_description, user_name, city, country, timezone, local_submit_time FROM ({_LOCAL})
"""

_PERIOD = """
CASE WHEN local_submit_time IS NULL THEN NULL
     WHEN isodow(local_submit_time) <= 5 AND hour(local_submit_time) BETWEEN 9 AND 10 THEN 'Early_Morning'
     WHEN isodow(local_submit_time) <= 5 AND hour(local_submit_time) BETWEEN 11 AND 12 THEN 'Late_Morning'
     WHEN isodow(local_submit_time) <= 5 AND hour(local_submit_time) BETWEEN 13 AND 15 THEN 'Early_Afternoon'
     WHEN isodow(local_submit_time) <= 4 AND hour(local_submit_time) BETWEEN 16 AND 18 THEN 'Late_Afternoon'
     WHEN isodow(local_submit_time) = 5 AND hour(local_submit_time) BETWEEN 16 AND 21 THEN 'Just_before_weekend'
     ELSE 'Out_of_Office_Hour' END
"""

OFFICE_HOURS_SQL = f"""
SELECT job_description, user_name, local_submit_time, {_PERIOD} AS office_hours FROM ({_LOCAL})
"""

OFFICE_HOUR_RUNTIME_PROFILE_SQL = f"""
SELECT o.office_hours, count(*) AS jobs, avg(j.target_runtime) AS mean_runtime,
       count(*) FILTER (WHERE j.target_runtime > 3600) AS long_jobs
FROM ({OFFICE_HOURS_SQL}) o
RIGHT JOIN ({JOB_TABLE_SQL}) j
    ON o.job_description IS NOT DISTINCT FROM j.job_description AND o.user_name IS NOT DISTINCT FROM j.user_name
GROUP BY o.office_hours
"""

RECENT_SUBMISSIONS_SQL = f"""
SELECT job_description, user_name, city, country,
       time_bucket(INTERVAL 30 MINUTES, submit_time_gmt) AS submit_slot
FROM ({USER_FEATURES_SQL})
WHERE city IS NOT NULL
  AND time_bucket(INTERVAL 30 MINUTES, submit_time_gmt)
      > (SELECT max(submit_time_gmt) FROM ({JOB_TABLE_SQL})) - INTERVAL 7 DAYS
"""
