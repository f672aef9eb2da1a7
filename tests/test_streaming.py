"""Streaming jobs give the batch answer whatever the batches, order or restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobcast.plans import streams
from jobcast.sources.tables import JOB_RUNS, TOOL_LOG
from jobcast.streaming import jobs
from jobcast.streaming.sinks import run_to_completion
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, normalise


def land_in_parts(spark, source: str, schema, landing: str, parts: int, seed: int) -> list[str]:
    """Write the rows of ``source`` as ``parts`` files in a shuffled order; return the file folders."""
    rows = spark.read.schema(schema).parquet(source).withColumn("_part", (F.rand(seed) * parts).cast("int"))
    folders = []
    for p in range(parts):
        folder = os.path.join(landing, f"part-{p:03d}")
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return folders


def stream_in_two_runs(spark, start, schema, source, parts=6, seed=1):
    """Land half the files, run, stop; land the rest, resume from the checkpoint."""
    staging = tempfile.mkdtemp(prefix="jobcast-stage-")
    landing = tempfile.mkdtemp(prefix="jobcast-landing-")
    out = tempfile.mkdtemp(prefix="jobcast-out-")
    folders = land_in_parts(spark, source, schema, staging, parts, seed)
    for i, folder in enumerate(folders):
        os.rename(folder, os.path.join(landing, os.path.basename(folder)))
        if i == parts // 2 - 1 or i == parts - 1:
            for q in start(f"{landing}/*/*.parquet", out):
                run_to_completion(q)
    return out


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


@pytest.mark.parametrize("seed", [1, 2])
def test_job_stats_resume_and_order(spark, root, seed):
    def start(src, out):
        return [jobs.start_job_stats(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)]

    out = stream_in_two_runs(spark, start, JOB_RUNS, f"{root}/job_runs.parquet", seed=seed)
    assert_same(jobs.job_stats_table(spark, f"{out}/t"), duck(root), streams.STREAMING_JOB_STATS_SQL)


def test_daily_runtime_resume(spark, root):
    def start(src, out):
        return [jobs.start_daily_runtime(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=2)]

    out = stream_in_two_runs(spark, start, JOB_RUNS, f"{root}/job_runs.parquet")
    assert_same(jobs.daily_runtime_table(spark, f"{out}/t"), duck(root), streams.STREAMING_DAILY_RUNTIME_SQL)


def test_tool_sets_resume(spark, root):
    def start(src, out):
        return [jobs.start_tool_sets(spark, src, f"{out}/t", f"{out}/ck", max_files_per_trigger=1)]

    out = stream_in_two_runs(spark, start, TOOL_LOG, f"{root}/tool_log.parquet")
    assert_same(jobs.tool_sets_table(spark, f"{out}/t"), duck(root), streams.STREAMING_TOOL_SETS_SQL)


def test_log_ingest_resume_without_loss_or_repeats(spark, root):
    def start(src, out):
        return jobs.start_log_ingest(spark, src, f"{out}/runs", f"{out}/bad", f"{out}/ck", max_files_per_trigger=1)

    out = stream_in_two_runs(spark, start, JOB_RUNS, f"{root}/job_runs.parquet")
    table = spark.read.schema(JOB_RUNS).parquet(f"{out}/runs").select(*JOB_RUNS.fieldNames())
    assert_same(table, duck(root), streams.STREAMING_LOG_INGEST_SQL)
    quarantined = spark.read.parquet(f"{out}/bad").count()
    invalid = duck(root).execute(
        "SELECT count(*) FROM job_runs WHERE NOT coalesce(job_run_time >= 0 AND job_description IS NOT NULL "
        "AND user_name IS NOT NULL AND finish_time_gmt >= start_time_gmt, false)"
    ).fetchone()[0]
    assert quarantined == invalid > 0
    # the table is partitioned by delivery day
    assert any(name.startswith("year=") for name in os.listdir(f"{out}/runs"))


def test_stats_equal_single_batch_run(spark, root):
    single = streams.streaming_job_stats(spark, root)
    assert normalise(single.collect()) == normalise(duck(root).execute(streams.STREAMING_JOB_STATS_SQL).fetchall())


def test_compacted_state_equals_full_update_log(spark, root):
    from jobcast.operators.runs import JOB_KEY
    from jobcast.streaming.sinks import compact_updates

    staging = tempfile.mkdtemp(prefix="jobcast-stage-")
    landing = tempfile.mkdtemp(prefix="jobcast-landing-")
    out = tempfile.mkdtemp(prefix="jobcast-out-")
    folders = land_in_parts(spark, f"{root}/job_runs.parquet", JOB_RUNS, staging, 4, seed=5)

    def run_stream():
        run_to_completion(jobs.start_job_stats(spark, f"{landing}/*/*.parquet", f"{out}/t", f"{out}/ck",
                                               max_files_per_trigger=1))

    for folder in folders[:2]:
        os.rename(folder, os.path.join(landing, os.path.basename(folder)))
    run_stream()
    compact_updates(spark, f"{out}/t", JOB_KEY, f"{out}/snapshot")
    for folder in folders[2:]:
        os.rename(folder, os.path.join(landing, os.path.basename(folder)))
    run_stream()
    full = normalise(jobs.job_stats_table(spark, f"{out}/t").collect())
    compacted = normalise(jobs.job_stats_table(spark, f"{out}/t", f"{out}/snapshot").collect())
    assert full == compacted
    assert_same(jobs.job_stats_table(spark, f"{out}/t", f"{out}/snapshot"), duck(root), streams.STREAMING_JOB_STATS_SQL)


@pytest.fixture(scope="module")
def partitioned_root(spark):
    """The two logs laid out in partition folders, beside a folder that must not be read."""
    source, target = data_dir("sf0.001"), tempfile.mkdtemp(prefix="jobcast-partitioned-")
    for name, schema, days in (("job_runs", JOB_RUNS, ("year", "month", "day")), ("tool_log", TOOL_LOG, ("year", "month"))):
        rows = spark.read.schema(schema).parquet(f"{source}/{name}.parquet")
        rows.write.partitionBy(*days).parquet(f"{target}/{name}.parquet")
        rows.limit(5).write.parquet(f"{target}/{name}.parquet.old")
    return target


@pytest.mark.parametrize("name", ["log_ingest", "job_stats", "daily_runtime", "tool_sets"])
def test_partitioned_logs_stream_alike(spark, partitioned_root, name):
    job, sql = getattr(streams, f"streaming_{name}"), getattr(streams, f"STREAMING_{name.upper()}_SQL")
    assert_same(job(spark, partitioned_root), duck(data_dir("sf0.001")), sql)
