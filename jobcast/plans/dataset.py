"""Dataset jobs: merged features, cleaning, time split, keyword dictionary, tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.config import DEFAULT, Workload
from jobcast.functions.copies import COPIES, repeat_rows
from jobcast.functions.text import tool_label
from jobcast.operators import dataset, keywords
from jobcast.operators.runs import JOB_KEY
from jobcast.plans.features import PROJECT_FEATURES_SQL, TOOL_FEATURES_SQL, USER_FEATURES_SQL
from jobcast.plans.log import JOB_TABLE_SQL
from jobcast.plans.workload import RuntimeWorkload
from jobcast.workspace import Workspace

SEGMENTS = ("all", "shortq", "mediumq", "batchq")
SPLITS = ("train", "test")


def build_training_sets(
    spark: SparkSession, root: str, cfg: Workload = DEFAULT, workspace: Workspace | None = None
) -> tuple[DataFrame, DataFrame, RuntimeWorkload]:
    """Build the train and test sets from the raw tables and write them as tables.

    The job table, the split and tagged jobs and the keyword dictionary are
    each written once and read back by every later stage; the dictionary is
    learned from train rows only and applied to both sets.  Each set is a
    table of its own: a table partitioned by split would have all merged rows
    sorted by it first, and they are far more than the jobs.
    """
    w = RuntimeWorkload(spark, root, cfg, persist=True, workspace=workspace)
    train, test = (w.workspace.write(w.training_sets.where(F.col("split") == split), f"{split}_set") for split in SPLITS)
    return train, test, w


def _persisted(spark: SparkSession, root: str) -> RuntimeWorkload:
    return RuntimeWorkload(spark, root, persist=True)


def merge_features(spark: SparkSession, root: str) -> DataFrame:
    """Project, user and tool features of jobs joined on job description."""
    return _persisted(spark, root).merged


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows with plausible labels and defaults for missing features."""
    return _persisted(spark, root).training_rows


def latest_day_split(spark: SparkSession, root: str) -> DataFrame:
    """Train rows finished before the latest start day, test rows started on it."""
    w = _persisted(spark, root)
    return repeat_rows(w.counted_rows(w.split_jobs).select(
        "row_sha2", "job_description", "user_name", "start_time_gmt", "finish_time_gmt", "split", COPIES
    ))


def frequent_tools(spark: SparkSession, root: str) -> DataFrame:
    """Tools observed on enough labelled training rows to learn keywords for."""
    return _persisted(spark, root).frequent_tools


def top_words_per_tool(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent command words among each frequent tool's training rows."""
    return _persisted(spark, root).top_words.select("tool", "word", "occurrences", "rank")


def keyword_precision(spark: SparkSession, root: str) -> DataFrame:
    """Share of training commands containing a candidate word whose job used the tool."""
    return _persisted(spark, root).keyword_precision.select("tool", "word", "with_word", "with_tool", "precision")


def keyword_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Learned (tool, keyword) pairs."""
    return _persisted(spark, root).keyword_dictionary


def keyword_owner(spark: SparkSession, root: str) -> DataFrame:
    """One owning tool per learned keyword."""
    return _persisted(spark, root).keyword_owner.select("keyword", "tool")


def tag_tools(spark: SparkSession, root: str) -> DataFrame:
    """Command-line tool tags of every train and test row."""
    w = _persisted(spark, root)
    return repeat_rows(w.counted_rows(w.tagged_jobs).select(
        "row_sha2", "job_description", "user_name", "split", "tool_extracted", COPIES
    ))


def training_sets(spark: SparkSession, root: str) -> DataFrame:
    """End-to-end train and test sets, each written as a table."""
    train, test, _ = build_training_sets(spark, root)
    return train.unionByName(test)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows per split and queue segment (and overall), zero counts included."""
    w = _persisted(spark, root)
    rows = w.counted_rows(w.split_jobs).select("split", dataset.queue_segment(F.col("queue_name"), w.cfg).alias("segment"), COPIES)
    per_segment = rows.groupBy("split", "segment").agg(F.sum(COPIES).alias("rows"))
    overall = rows.groupBy("split").agg(F.sum(COPIES).alias("rows")).withColumn("segment", F.lit("all"))
    counts = per_segment.unionByName(overall)
    grid = spark.createDataFrame([(s, g) for s in SPLITS for g in SEGMENTS], "split string, segment string")
    return grid.join(counts, ["split", "segment"], "left").select(
        "split", "segment", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def shared_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Descriptions used by several users, with the merged rows they produce."""
    w = RuntimeWorkload(spark, root, persist=True)
    shared = (
        w.job_table.groupBy("job_description")
        .agg(F.count_distinct("user_name").alias("users"))
        .where(F.col("users") >= 2)
    )
    # a description's merged rows are the product of its rows on the three sides
    out = shared
    for name, side in (("_p", w.project_features), ("_u", w.user_features), ("_t", w.tool_features)):
        out = out.join(side.groupBy("job_description").agg(F.count(F.lit(1)).alias(name)), "job_description", "left")
    rows = F.coalesce(F.col("_p"), F.lit(0)) * F.coalesce(F.col("_u"), F.lit(1)) * F.coalesce(F.col("_t"), F.lit(1))
    return out.select("job_description", "users", rows.cast("bigint").alias("merged_rows"))


def tool_runtime_profile(spark: SparkSession, root: str) -> DataFrame:
    """Runtime by tagged tool set, per split."""
    w = _persisted(spark, root)
    return (
        w.counted_rows(w.tagged_jobs)
        .groupBy("split", "tool_extracted")
        .agg(
            F.sum(COPIES).alias("rows"),
            F.count_distinct(F.struct(*JOB_KEY)).alias("jobs"),
            (F.sum(F.col("target_runtime") * F.col(COPIES)) / F.sum(COPIES)).alias("mean_runtime"),
            F.max("target_runtime").alias("max_runtime"),
        )
    )


def tagging_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per split and tool: rows observed using it, tagged with it, and both."""
    w = _persisted(spark, root)
    rows = w.counted_rows(w.tagged_jobs, tool_columns=("tool",)).where(F.col("tool").isNotNull())
    observed = F.split(tool_label(F.col("tool")), "@", -1)
    tagged = F.when(F.col("tool_extracted") == keywords.NO_TOOL, F.array().cast("array<string>")).otherwise(
        F.split(F.col("tool_extracted"), "@", -1)
    )
    sets = rows.select("split", observed.alias("_obs"), tagged.alias("_tag"), COPIES)
    sets = sets.groupBy("split", "_obs", "_tag").agg(F.sum(COPIES).alias(COPIES))
    per_tool = sets.select("split", "_obs", "_tag", COPIES, F.explode(F.array_union("_obs", "_tag")).alias("tool"))
    in_obs = F.array_contains("_obs", F.col("tool"))
    in_tag = F.array_contains("_tag", F.col("tool"))
    return per_tool.groupBy("split", "tool").agg(
        *[F.sum(F.when(held, F.col(COPIES)).otherwise(0)).alias(name) for name, held in (
            ("observed_rows", in_obs), ("tagged_rows", in_tag), ("both_rows", in_obs & in_tag))]
    )


# --- Reference SQL (DuckDB dialect) -------------------------------------
_USER_SIDE = "bl, pl, mag, city, country, directmanagerid, sitecode, identitystatus, identitytype, user_skills, job_class, moving_average"

MERGE_FEATURES_SQL = f"""
SELECT p.*, {', '.join('u.' + c.strip() for c in _USER_SIDE.split(','))}, t.tool, t.vendor
FROM ({PROJECT_FEATURES_SQL}) p
LEFT JOIN ({USER_FEATURES_SQL}) u ON p.job_description = u.job_description
LEFT JOIN ({TOOL_FEATURES_SQL}) t ON p.job_description = t.job_description
"""


def _as_text(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL THEN 'Not_mentioned' ELSE "
        f"'[' || array_to_string(list_transform({c}, lambda e: coalesce(e, 'null')), ', ') || ']' END AS {c}"
    )


_FILLED = ", ".join(
    f"coalesce({c}, 'Not_mentioned') AS {c}"
    for c in dataset.TEXT_DEFAULTS
)

TRAINING_ROWS_SQL = f"""
SELECT * REPLACE (
    coalesce(STDEV_runtime, 0) AS STDEV_runtime, coalesce(mem_req, 0) AS mem_req,
    CAST(coalesce(num_slots, 1) AS INTEGER) AS num_slots, {_FILLED},
    {_as_text('user_skills')}, {_as_text('milestone_code_mapping')}
)
FROM ({MERGE_FEATURES_SQL}) WHERE target_runtime <= 2419200
"""

_SPLIT_ROWS = f"""
SELECT * FROM (
    SELECT t.*, CASE WHEN CAST(t.finish_time_gmt AS DATE) < d.d THEN 'train'
                     WHEN CAST(t.start_time_gmt AS DATE) = d.d THEN 'test' END AS split
    FROM ({TRAINING_ROWS_SQL}) t, (SELECT max(CAST(start_time_gmt AS DATE)) AS d FROM ({TRAINING_ROWS_SQL})) d
) WHERE split IS NOT NULL
"""

LATEST_DAY_SPLIT_SQL = f"""
SELECT row_sha2, job_description, user_name, start_time_gmt, finish_time_gmt, split FROM ({_SPLIT_ROWS})
"""

_WORD = "'[\\p{L}\\p{Nl}\\p{No}]{2,}'"

_LABELLED = f"""
SELECT job_cmd, tool,
       array_to_string(list_sort(list_distinct(list_transform(tool, lambda t: replace(t, ' ', '')))), '@') AS tool_list
FROM ({_SPLIT_ROWS}) WHERE split = 'train' AND tool IS NOT NULL
"""

FREQUENT_TOOLS_SQL = f"""
SELECT ltrim(t) AS tool, count(*) AS rows FROM (SELECT unnest(tool) AS t FROM ({_LABELLED}))
GROUP BY 1 HAVING count(*) > 200
"""

TOP_WORDS_PER_TOOL_SQL = f"""
WITH l AS ({_LABELLED}), f AS ({FREQUENT_TOOLS_SQL}),
matched AS (
    SELECT f.tool, l.job_cmd FROM l JOIN f
      ON list_bool_and(list_transform(string_split(f.tool, ''), lambda c: contains(l.tool_list, c)))
),
counts AS (
    SELECT tool, word, count(*) AS occurrences
    FROM (SELECT tool, unnest(regexp_extract_all(job_cmd, {_WORD})) AS word FROM matched)
    GROUP BY tool, word
)
SELECT tool, word, occurrences,
       CAST(row_number() OVER (PARTITION BY tool ORDER BY occurrences DESC, word) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 25
"""

KEYWORD_PRECISION_SQL = f"""
WITH l AS ({_LABELLED}), c AS ({TOP_WORDS_PER_TOOL_SQL})
SELECT c.tool, c.word, count(*) AS with_word,
       count(*) FILTER (WHERE list_contains(string_split(l.tool_list, '@'), c.tool)) AS with_tool,
       with_tool / with_word AS precision
FROM c JOIN l ON contains(l.job_cmd, c.word) GROUP BY c.tool, c.word
"""

KEYWORD_DICTIONARY_SQL = f"""
SELECT DISTINCT tool, keyword FROM (
    SELECT tool, word AS keyword FROM ({KEYWORD_PRECISION_SQL}) WHERE precision > 0.85
    UNION ALL SELECT tool, tool FROM ({FREQUENT_TOOLS_SQL})
)
"""

KEYWORD_OWNER_SQL = f"SELECT keyword, max(tool) AS tool FROM ({KEYWORD_DICTIONARY_SQL}) GROUP BY keyword"

_TAGGED = f"""
WITH s AS ({_SPLIT_ROWS}), o AS ({KEYWORD_OWNER_SQL}),
words AS (SELECT DISTINCT job_cmd, unnest(regexp_extract_all(job_cmd, {_WORD})) AS w FROM (SELECT DISTINCT job_cmd FROM s)),
tags AS (
    SELECT job_cmd, array_to_string(list_sort(list(DISTINCT o.tool)), '@') AS tags
    FROM words JOIN o ON o.keyword = words.w GROUP BY job_cmd
)
SELECT s.*, coalesce(tags.tags, 'None') AS tool_extracted FROM s LEFT JOIN tags ON s.job_cmd = tags.job_cmd
"""

TAG_TOOLS_SQL = f"SELECT row_sha2, job_description, user_name, split, tool_extracted FROM ({_TAGGED})"

TRAINING_SETS_SQL = f"SELECT * FROM ({_TAGGED})"

SPLIT_SIZES_SQL = f"""
WITH t AS (
    SELECT split, CASE WHEN queue_name = 'shortq' THEN 'shortq' WHEN queue_name = 'mediumq' THEN 'mediumq'
                       ELSE 'batchq' END AS segment
    FROM ({_TAGGED})
),
grid AS (SELECT * FROM (VALUES ('train'), ('test')) s(split), (VALUES ('all'), ('shortq'), ('mediumq'), ('batchq')) g(segment))
SELECT grid.split, grid.segment,
       (SELECT count(*) FROM t WHERE t.split = grid.split AND (grid.segment = 'all' OR t.segment = grid.segment)) AS rows
FROM grid
"""

SHARED_DESCRIPTIONS_SQL = f"""
WITH j AS ({JOB_TABLE_SQL}), m AS ({MERGE_FEATURES_SQL})
SELECT job_description, count(DISTINCT user_name) AS users,
       (SELECT count(*) FROM m WHERE m.job_description = j.job_description) AS merged_rows
FROM j GROUP BY job_description HAVING count(DISTINCT user_name) >= 2
"""

TOOL_RUNTIME_PROFILE_SQL = f"""
SELECT split, tool_extracted, count(*) AS rows, count(DISTINCT (job_description, user_name)) AS jobs,
       avg(target_runtime) AS mean_runtime, max(target_runtime) AS max_runtime
FROM ({_TAGGED}) GROUP BY split, tool_extracted
"""

TAGGING_AGREEMENT_SQL = f"""
WITH r AS (
    SELECT split,
           string_split(array_to_string(list_sort(list_distinct(list_transform(tool, lambda t: replace(t, ' ', '')))), '@'), '@') AS obs,
           CASE WHEN tool_extracted = 'None' THEN CAST([] AS VARCHAR[]) ELSE string_split(tool_extracted, '@') END AS tag
    FROM ({_TAGGED}) WHERE tool IS NOT NULL
),
e AS (SELECT split, obs, tag, unnest(list_distinct(list_concat(obs, tag))) AS tool FROM r)
SELECT split, tool, count(*) FILTER (WHERE list_contains(obs, tool)) AS observed_rows,
       count(*) FILTER (WHERE list_contains(tag, tool)) AS tagged_rows,
       count(*) FILTER (WHERE list_contains(obs, tool) AND list_contains(tag, tool)) AS both_rows
FROM e GROUP BY split, tool
"""
