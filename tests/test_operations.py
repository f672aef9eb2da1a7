"""Run history, failure streaks, slot use and teams on small hand-worked logs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from jobcast.operators import keywords, localtime, projects, spelling, templates, usage
from jobcast.plans import features, log
from jobcast.plans import localtime as localtime_jobs
from jobcast.workspace import Workspace
from tests.helpers import run, table

DAY = dt.datetime(2024, 1, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def timed(name, submit, finish, **kw):
    return run(name, "100001", submit_time_gmt=at(submit), start_time_gmt=at(submit), finish_time_gmt=at(finish), **kw)


def test_slots_of_touching_and_long_runs(spark):
    rows = [timed("a", 0, 1, num_slots=4), timed("b", 1, 1.5, num_slots=2), timed("c", 1.5, 4.25, num_slots=None),
            timed("d", 1.25, 1.5, num_slots=0), timed("e", 2, 2, num_slots=9)]
    got = {r.hour: (r.runs, r.slot_hours, r.peak_slots) for r in usage.hourly_slot_usage(table(spark, "job_runs", rows)).collect()}
    assert got == {at(0): (1, 4.0, 4), at(1): (3, 1 + 0.25 + 0.5, 3), at(2): (1, 1.0, 1), at(3): (1, 1.0, 1), at(4): (1, 0.25, 1)}


def test_teams_with_a_circle_and_an_absent_manager(spark):
    lines = [("ann", "bob"), ("bob", "cy"), ("cy", "ann"), ("dee", "bob"), ("eve", "gone"), ("fay", None), ("gus", "gus")]
    staff = table(spark, "staff_directory", [{"user_name": u, "directmanagerid": m} for u, m in lines])
    runs = table(spark, "job_runs", [run("1", "p", user_name="dee", job_run_time=3600), run("2", "p", user_name="gone", job_run_time=None)])
    got = {r.manager: tuple(r)[1:] for r in usage.team_compute_rollup(staff, runs, Workspace(spark)).collect()}
    assert got == {
        "bob": (2, 4, 2, 1, 1.0),  # ann, dee, then cy through ann
        "cy": (1, 4, 2, 1, 1.0),
        "ann": (1, 4, 3, 1, 1.0),
        "gone": (1, 2, 1, 1, 0.0),
        "gus": (1, 1, 0, 0, 0.0),
    }


def test_jobs_without_a_user_count_in_the_profiles(spark, small_root):
    jobs = log.job_table(spark, small_root)
    profile = localtime_jobs.office_hour_runtime_profile(spark, small_root)
    assert profile.agg(F.sum("jobs")).first()[0] == jobs.count()
    nobody = spark.createDataFrame([("j", None, 5.0, ["M1", "M1"]), ("k", "u", None, None)],
                                   "job_description string, user_name string, target_runtime double, milestone_code_mapping array<string>")
    phases = {r.milestone_class: (r.jobs, r.mean_runtime) for r in projects.milestone_phase_runtime(nobody).collect()}
    assert phases == {"M1": (1, 5.0), None: (1, None)}
    periods = nobody.select("job_description", "user_name", F.lit(None).cast("string").alias("office_hours"))
    assert [tuple(r) for r in localtime.office_hour_runtime_profile(periods, nobody).collect()] == [(None, 2, 5.0, 0)]
    assert features.milestone_phase_runtime(spark, small_root).count() > 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_match_all_edit_distances(spark):
    rng = random.Random(9)
    names = ["".join(rng.choice("abcü") for _ in range(rng.randrange(0, 8))) for _ in range(120)]
    aliases = {n + rng.choice(["", "a", "漢"]) for n in names[:50]} | {"a" * 30}
    strings = {n.upper() + rng.choice(["", ".x"]) for n in names[40:]} | {"b" * 200}
    unresolved = spark.createDataFrame([(s, 1) for s in strings] + [(None, 4)], "project_name string, runs long")
    catalog = spark.createDataFrame([(i, a) for a in aliases for i in ("2", "1")], "project_id string, alias string")
    for most in (1, 2):
        got = {(r.project_name, r.alias, r.distance) for r in spelling.alias_suggestions(unresolved, catalog, most).collect()}
        every = {(s, a, edits(s.split(".")[0].lower(), a)) for s in strings for a in aliases}
        assert got == {x for x in every if x[2] <= most} and got


def test_templates_mask_what_varies(spark):
    commands = ["run_a -x 7  -seed 41", "run_a\t-seed 5", "run_a -seed 6 7 8\n", "run_a y -seed", "", " 9", None]
    rows = table(spark, "job_runs", [run(str(i), "p", job_cmd=c) for i, c in enumerate(commands)])
    got = {r.row_sha2: r.template for r in templates.command_templates(rows, min_share=0.5).collect()}
    assert got == {"0": "run_a <*> -seed <*>", "1": "run_a -seed <*>", "2": "run_a -seed <*>", "3": "run_a <*> -seed", "4": "", "5": "<*>"}


def test_every_core_hour_is_charged_once(spark):
    rows = [run("a", "Alpha.1", job_run_time=7200, num_slots=None), run("b", "123456.x", job_run_time=3600), run("c", "odd", user_name=None)]
    catalog = spark.createDataFrame([("100001", "alpha"), ("100002", "alpha")], "project_id string, alias string")
    snapshots = [{"user_name": "u1", "bl": bl, "ingested_at": dt.datetime(2023, 12, day)} for bl, day in (("old", 1), ("new", 20))]
    snapshots.append({"user_name": "u1", "bl": "later", "ingested_at": dt.datetime(2024, 2, 1)})
    bill = usage.compute_chargeback(table(spark, "job_runs", rows), catalog, table(spark, "staff_directory", snapshots)).collect()
    assert {(r.project_id, r.bl, r.runs, round(r.core_hours, 6)) for r in bill} == {
        ("100001", "new", 1, 1.0), ("100002", "new", 1, 1.0), ("123456", "new", 1, 1.0), (None, None, 1, round(100 / 3600, 6))}


def test_a_row_counts_once_for_a_tool_it_names_twice(spark):
    rows = spark.createDataFrame([([" b", "b", "c"],), (["b"],)], "tool array<string>")
    assert {tuple(r) for r in keywords.frequent_tools(rows, 0).collect()} == {("b", 2), ("c", 1)}


def test_teams_are_not_sent_through_the_driver(spark):
    staff = spark.createDataFrame([("b", "a"), ("c", "b"), ("a", "c")], "user_name string, directmanagerid string")
    runs = spark.createDataFrame([("b", 3600, 2)], "user_name string, job_run_time long, num_slots int")
    rollup = usage.team_compute_rollup(staff, runs, Workspace(spark))
    assert {(r.manager, r.people, r.levels, r.core_hours) for r in rollup.collect()} == {(m, 3, 2, 2.0) for m in "abc"}
    assert "Broadcast" not in rollup._jdf.queryExecution().executedPlan().toString()


def test_common_words_are_found_once_per_command(spark):
    rows = spark.createDataFrame([("r", "run -x 7")], "row_sha2 string, job_cmd string")
    plan = templates.command_templates(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_intersect(" in plan and "array_contains(array_intersect(" not in plan
