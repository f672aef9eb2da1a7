"""Build small input tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt

from jobcast.sources.tables import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    """A DataFrame with ``name``'s declared schema; unnamed columns are NULL."""
    schema = SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def run(row_sha2: str, project: str | None, day: int = 1, **kw) -> dict:
    """A job-log row that passes every eligibility test unless overridden."""
    start = dt.datetime(2024, 1, day, 10, 0, 0)
    runtime = kw.pop("job_run_time", 100)
    base = {
        "row_sha2": row_sha2,
        "project_name": project,
        "user_name": "u1",
        "user_group": "g",
        "cluster_name": "eu-hpc01",
        "queue_name": "shortq",
        "job_description": "p/job~u1",
        "job_name": "job",
        "job_cmd": "run_sim -x",
        "job_exit_status": "DONE",
        "submit_time_gmt": start - dt.timedelta(seconds=60),
        "start_time_gmt": start,
        "finish_time_gmt": start + dt.timedelta(seconds=runtime or 0),
        "start_time": start,
        "job_run_time": runtime,
        "mem_req": 1024.0,
        "job_mem_usage": 512.0,
        "num_slots": 1,
        "year": 2024,
        "month": 1,
        "day": day,
    }
    base.update(kw)
    return base
