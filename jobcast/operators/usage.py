"""Who holds the cluster: slots in use over time, and compute used by whole teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcast.functions.text import first_segment
from jobcast.functions.time import floor_minutes
from jobcast.workspace import Workspace


def hourly_slot_usage(runs: DataFrame) -> DataFrame:
    """Per cluster and hour: runs that held slots, slot hours, and the most slots held at once.

    Starts and ends change the number of slots held.  Changes are summed by
    instant, then run on within each hour from what the hours before add up to.
    So a run counts in every hour it lasts without a row for each, and work is
    spread by hour.
    """
    slots = F.greatest(F.coalesce("num_slots", F.lit(1)), F.lit(1)).cast("long")
    held = runs.where(F.col("finish_time_gmt") > F.col("start_time_gmt"))
    starts = held.select("cluster_name", F.col("start_time_gmt").alias("at"), slots.alias("slots"), F.lit(1).alias("runs"), F.lit(1).alias("begun"))
    ends = held.select("cluster_name", F.col("finish_time_gmt").alias("at"), -slots.alias("slots"), F.lit(-1).alias("runs"), F.lit(0).alias("begun"))
    changes = starts.union(ends).groupBy("cluster_name", "at").agg(*[F.sum(c).alias(c) for c in ("slots", "runs", "begun")])
    changes = changes.withColumn("hour", floor_minutes(F.col("at"), 60))

    hours = changes.groupBy("cluster_name", "hour").agg(F.sum("slots").alias("slots"), F.sum("runs").alias("runs"))
    in_order = Window.partitionBy("cluster_name").orderBy("hour")
    # every hour up to the next one with a change begins with what is held by then
    until = F.coalesce(F.lead("hour").over(in_order), F.col("hour"))
    held_then = hours.select("cluster_name", "hour", until.alias("until"), *[F.sum(c).over(in_order).alias(c) for c in ("slots", "runs")])
    following = held_then.where(F.col("until") > F.col("hour")).select(
        "cluster_name", F.explode(F.expr("sequence(hour + interval 1 hour, until, interval 1 hour)")).alias("at"), "slots", "runs", F.lit(0).alias("begun"))
    opening = following.withColumn("hour", F.col("at"))

    instants = changes.unionByName(opening).groupBy("cluster_name", "hour", "at").agg(*[F.sum(c).alias(c) for c in ("slots", "runs", "begun")])
    in_hour = Window.partitionBy("cluster_name", "hour").orderBy("at")
    end = F.coalesce(F.lead("at").over(in_hour), F.expr("hour + interval 1 hour"))
    levels = instants.select(
        "cluster_name", "hour", "at", "begun", F.timestamp_diff("MICROSECOND", F.col("at"), end).alias("lasts"),
        F.sum("slots").over(in_hour).alias("slots"), F.sum("runs").over(in_hour).alias("runs"))
    at_start = F.col("at") == F.col("hour")
    held_runs = F.sum(F.when(at_start, F.col("runs")).otherwise(F.col("begun")))
    return levels.groupBy("cluster_name", "hour").agg(
        held_runs.alias("runs"), (F.sum(F.col("slots") * F.col("lasts")) / 3_600_000_000).alias("slot_hours"), F.max("slots").alias("peak_slots"),
    ).where("runs > 0")


def teams(staff: DataFrame, space: Workspace) -> DataFrame:
    """Everyone's (member) managers at all levels, with the fewest reporting steps between them.

    Each round adds those who report to the members found last, and ends when
    it finds nobody new, so circles of reporting lines end too.  The
    joins are merge joins: broadcasts would send the staff through the driver
    in every round.
    """
    reports = staff.select(F.col("directmanagerid").alias("boss"), F.col("user_name").alias("report")).where("boss is not null").distinct()
    latest = space.write(reports.select(F.col("boss").alias("manager"), F.col("boss").alias("member"), F.lit(0).alias("steps")).distinct(), "team-0")
    found, steps = latest, 0
    while not latest.isEmpty():
        steps += 1
        reached = latest.join(reports.hint("merge"), F.col("member") == F.col("boss")).select("manager", F.col("report").alias("member"), F.lit(steps).alias("steps"))
        latest = space.write(reached.distinct().join(found.hint("merge"), ["manager", "member"], "left_anti"), f"team-{steps}")
        found = found.union(latest)
    return found


def team_compute_rollup(staff: DataFrame, runs: DataFrame, space: Workspace) -> DataFrame:
    """Per manager: direct reports, people and levels of the whole team, and the runs and core hours it used."""
    core_seconds = F.coalesce("job_run_time", F.lit(0)) * F.coalesce("num_slots", F.lit(1))
    used = runs.groupBy(F.col("user_name").alias("member")).agg(F.count(F.lit(1)).alias("runs"), F.sum(core_seconds).alias("core_seconds"))
    direct = staff.groupBy(F.col("directmanagerid").alias("manager")).agg(F.count_distinct("user_name").alias("direct_reports"))
    team = teams(staff, space).join(used.hint("merge"), "member", "left").groupBy("manager").agg(
        F.count(F.lit(1)).alias("people"), F.max("steps").alias("levels"), F.coalesce(F.sum("runs"), F.lit(0)).alias("runs"),
        (F.coalesce(F.sum("core_seconds"), F.lit(0)) / 3600).alias("core_hours"))
    return team.join(direct.hint("merge"), "manager").select("manager", "direct_reports", "people", "levels", "runs", "core_hours")


def compute_chargeback(runs: DataFrame, catalog: DataFrame, directory: DataFrame) -> DataFrame:
    """Runs and core hours per month, project and the unit (bl, pl) of the user at submission.

    A run whose alias names several projects is charged to them in equal
    shares.  Directory snapshots hold until the user's next one, so each run
    meets one of them at most.
    """
    ids = catalog.groupBy(F.col("alias").alias("_alias")).agg(F.collect_set("project_id").alias("_ids"))
    start = first_segment(F.col("project_name"))
    own = F.array(F.when(F.length("_start") == 6, F.col("_start")))
    core_hours = F.coalesce("job_run_time", F.lit(0)) * F.coalesce("num_slots", F.lit(1)) / 3600
    charged = runs.withColumn("_start", start).join(ids, F.lower("_start") == F.col("_alias"), "left").select(
        F.trunc(F.to_date("start_time_gmt"), "month").alias("month"), "user_name", "submit_time_gmt",
        F.coalesce("_ids", own).alias("_projects"), core_hours.alias("_core_hours"))

    until = F.lead("ingested_at").over(Window.partitionBy("user_name").orderBy("ingested_at"))
    units = directory.select(F.col("user_name").alias("_user"), "bl", "pl", F.col("ingested_at").alias("_from"), until.alias("_until"))
    then = (F.col("_from") <= F.col("submit_time_gmt")) & (F.col("_until").isNull() | (F.col("submit_time_gmt") < F.col("_until")))
    placed = charged.join(units, (F.col("user_name") == F.col("_user")) & then, "left")
    shares = placed.select("month", F.explode("_projects").alias("project_id"), "bl", "pl", (F.col("_core_hours") / F.size("_projects")).alias("_share"))
    return shares.groupBy("month", "project_id", "bl", "pl").agg(F.count(F.lit(1)).alias("runs"), F.sum("_share").alias("core_hours"))
