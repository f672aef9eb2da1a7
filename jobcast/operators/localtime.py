"""Local-time operators: users' wall-clock submit times and office-hour periods."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobcast.functions.time import floor_minutes, office_hours, utc_to_local
from jobcast.operators.runs import JOB_KEY

LONG_JOB_SECONDS = 3600


def attach_local_time(rows: DataFrame, city_zones: DataFrame) -> DataFrame:
    """Add the user's ``timezone`` and ``local_submit_time``.

    The zone table has one row per (city, country) and a fixed, small size,
    so it is broadcast; rows without a matching zone get NULLs.
    """
    zones = F.broadcast(city_zones.select(F.col("city").alias("_c"), F.col("country").alias("_k"), "timezone"))
    joined = rows.join(zones, (F.col("city") == F.col("_c")) & (F.col("country") == F.col("_k")), "left")
    return joined.drop("_c", "_k").withColumn(
        "local_submit_time", utc_to_local(F.col("submit_time_gmt"), F.col("timezone"))
    )


def recent_submissions(rows: DataFrame, as_of: Column | dt.datetime, days: int = 7) -> DataFrame:
    """Rows of located users submitted in the ``days`` before ``as_of``, in half-hour slots."""
    located = rows.where(F.col("city").isNotNull()).withColumn(
        "submit_slot", floor_minutes(F.col("submit_time_gmt"), 30)
    )
    cutoff = (as_of if isinstance(as_of, Column) else F.lit(as_of)) - F.expr(f"INTERVAL {int(days)} DAYS")
    return located.where(F.col("submit_slot") > cutoff)


def with_office_hours(rows: DataFrame) -> DataFrame:
    """Add the office-hour period of ``local_submit_time``."""
    return rows.withColumn("office_hours", office_hours(F.col("local_submit_time")))


def office_hour_runtime_profile(periods: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs, mean runtime and long jobs per office-hour period.

    Every job counts once.  Periods are matched to job labels on the job key,
    where NULL is a value.
    """
    labels = jobs.select(*[F.col(c).alias(f"_{c}") for c in JOB_KEY], "target_runtime")
    same_job = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in JOB_KEY])
    return (
        periods.select(*JOB_KEY, "office_hours")
        .join(labels, same_job, "right")
        .groupBy("office_hours")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.avg("target_runtime").alias("mean_runtime"),
            F.count(F.when(F.col("target_runtime") > LONG_JOB_SECONDS, 1)).alias("long_jobs"),
        )
    )
