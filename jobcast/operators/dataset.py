"""Dataset operators: merge the feature halves, clean, and split by time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.copies import COPIES, task_count
from jobcast.functions.text import array_text
from jobcast.operators.users import PROFILE_COLUMNS

USER_SIDE = (*PROFILE_COLUMNS, "user_skills", "job_class", "moving_average")
TOOL_SIDE = ("tool", "vendor")

TEXT_DEFAULTS = (
    "user_name",
    "user_group",
    "queue_name",
    "ifrs_type",
    "technology",
    "pf_level_6",
    "project_life_cycle",
    "project_mag_code",
)


#: Jobs of one description that are merged in the same task.
JOBS_PER_TASK = 4


def merge_features(project: DataFrame, user: DataFrame, tool: DataFrame, keys: tuple[str, ...],
                   jobs: DataFrame | None = None) -> DataFrame:
    """Left-join the user and tool halves onto the project half.

    With ``keys=("job_description",)`` a description shared by k users
    yields k*k rows per project row and features cross between users;
    adding ``user_name`` to the keys matches each job with its own features.
    NULL keys never match.

    Keys with more than ``JOBS_PER_TASK`` rows are split: their project rows
    are dealt over several parts, and their user and tool rows are repeated
    for each part, which is little beside the merged rows.  The parts are
    dealt over a fixed number of tasks, since the merged rows are far more than
    the rows that go in.  ``jobs`` is a table with the keys of ``project`` that
    is cheaper to count.
    """
    counts = (project if jobs is None else jobs).groupBy(*keys).agg(F.count(F.lit(1)).alias("_jobs"))
    shared = counts.where(F.col("_jobs") > JOBS_PER_TASK).select(
        *keys, F.ceil(F.col("_jobs") / JOBS_PER_TASK).cast("int").alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    columns = project.columns
    merged = project.join(shared, list(keys), "left").withColumn("_part", F.pmod(F.xxhash64("user_name"), parts).cast("int"))
    merged = merged.repartition(task_count(project), *keys, "_part")
    for side, cols in ((user, USER_SIDE), (tool, TOOL_SIDE)):
        repeated = side.join(shared, list(keys), "left").select(
            *keys, F.explode(F.sequence(F.lit(0), parts - 1)).alias("_part"), *cols)
        merged = merged.join(repeated, [*keys, "_part"], "left")
        columns = [*columns, *cols]
    return merged.select(*columns)


def merge_counts(project: DataFrame, user: DataFrame, tool: DataFrame, keys: tuple[str, ...],
                 user_columns: tuple[str, ...] = (), tool_columns: tuple[str, ...] = ()) -> DataFrame:
    """The rows of ``merge_features`` with only some columns of the user and tool halves.

    Merged rows of a project row that are equal in these columns are held once,
    and ``copies`` counts them.  A description of k users so gives k rows
    instead of k*k*k if no column is asked for.
    """
    merged, copies = project, F.lit(1).cast("long")
    for name, side, columns in (("_users", user, user_columns), ("_tools", tool, tool_columns)):
        merged = merged.join(side.groupBy(*keys, *columns).agg(F.count(F.lit(1)).alias(name)), list(keys), "left")
        copies = copies * F.coalesce(F.col(name), F.lit(1))
    return merged.select(*project.columns, *user_columns, *tool_columns, copies.alias(COPIES))


def cap_runtime(rows: DataFrame, max_seconds: int) -> DataFrame:
    """Keep rows whose label is at most ``max_seconds`` (inclusive); NULL labels go."""
    return rows.where(F.col("target_runtime") <= max_seconds)


def fill_defaults(rows: DataFrame, cfg: Workload) -> DataFrame:
    """Fill defaults for missing features; the model reads two arrays as text.

    Spread and requested memory default to 0, slots to 1, eight text features
    to ``cfg.missing_text``; skills and milestone classes become '[a, b]'
    text.  ``project_name`` and ``moving_average`` stay unfilled.
    """
    fills = {
        "STDEV_runtime": F.coalesce(F.col("STDEV_runtime"), F.lit(0.0)),
        "mem_req": F.coalesce(F.col("mem_req"), F.lit(0.0)),
        "num_slots": F.coalesce(F.col("num_slots"), F.lit(1)),
        "user_skills": array_text(F.col("user_skills"), cfg.missing_text),
        "milestone_code_mapping": array_text(F.col("milestone_code_mapping"), cfg.missing_text),
    }
    for c in TEXT_DEFAULTS:
        fills[c] = F.coalesce(F.col(c), F.lit(cfg.missing_text))
    return rows.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in rows.columns])


def training_rows(merged: DataFrame, cfg: Workload) -> DataFrame:
    """Drop missing or implausible labels, then fill defaults for missing features."""
    return fill_defaults(cap_runtime(merged, cfg.runtime_cap_seconds), cfg)


def split_column(rows: DataFrame, day_source: DataFrame | None = None) -> F.Column:
    """'train', 'test' or NULL by the latest GMT start day D of ``rows``.

    Train rows finished before D; test rows started on D; rows that started
    before D and finished on or after it are in neither set.  D is a scalar
    subquery, evaluated once.  ``day_source`` may name a smaller frame with
    the same set of start times (such as the job rows the merged rows were
    left-joined from), so D need not recompute ``rows``.
    """
    source = rows if day_source is None else day_source
    latest_day = source.select(F.max(F.to_date("start_time_gmt"))).scalar()
    return F.when(F.to_date("finish_time_gmt") < latest_day, F.lit("train")).when(
        F.to_date("start_time_gmt") == latest_day, F.lit("test")
    )


def latest_day_split(rows: DataFrame, day_source: DataFrame | None = None) -> DataFrame:
    """Rows with a ``split`` column; rows in neither set are dropped."""
    return rows.withColumn("split", split_column(rows, day_source)).where(F.col("split").isNotNull())


def queue_segment(queue: F.Column, cfg: Workload) -> F.Column:
    """Model segment of a queue: the short and medium queues, else batch."""
    return (
        F.when(queue == cfg.short_queue, F.lit(cfg.short_queue))
        .when(queue == cfg.medium_queue, F.lit(cfg.medium_queue))
        .otherwise(F.lit("batchq"))
    )
