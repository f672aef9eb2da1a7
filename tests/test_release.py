"""Pseudonyms against a plain version, and joins between the released tables."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from jobcast.operators.pseudonyms import Pseudonyms, all_names
from jobcast.plans.release import pseudonymised_log
from jobcast.sources.tables import SCHEMAS, Tables
from jobcast.workspace import Workspace


def replace(text, names, code):
    """Scan from the left; at each place the longest name with no word character beside it."""
    done, at = "", 0
    while text is not None and at < len(text):
        fits = [n for n in names if text.startswith(n, at) and not re.match(r"\w", text[at + len(n) :]) and not (at and re.match(r"\w", text[at - 1]))]
        longest = max(fits, key=len, default=None)
        done, at = (done + code[longest], at + len(longest)) if fits else (done + text[at], at + 1)
    return None if text is None else done


def test_names_in_texts_match_a_plain_scan(spark):
    # made-up names, some inside others, with signs that patterns read as commands
    names = ["ann", "Ann", "ann.b", "b", "b+c", "$x", "ü", "a b", "\\E", "??", "svc_1"]
    rng = random.Random(3)
    parts = [*names, " ", ".", "_", "~", "x", "1", "/", "+", "$", "ann_", "é"]
    texts = ["", None, *("".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(500))]
    rows = [(i, t, texts[-i]) for i, t in enumerate(texts)]
    codes = Pseudonyms(all_names((spark.createDataFrame([(n,) for n in [*names, "", None]], "user string"), "user")))
    code = {r.name: r.code for r in codes.names.select("name", codes.of(F.col("name")).alias("code")).collect()}
    assert set(code) == set(names) and len(set(code.values())) == len(names)
    got = codes.in_texts(spark.createDataFrame(rows, "i int, a string, b string"), "a", "b").collect()
    assert {r.i: (r.a, r.b) for r in got} == {i: (replace(a, names, code), replace(b, names, code)) for i, a, b in rows}


def test_released_tables_hold_no_name_and_still_join(spark, small_root):
    space, tables = Workspace(spark), Tables(spark, small_root)
    log = pseudonymised_log(spark, small_root, space)
    assert log.columns == SCHEMAS["job_runs"].fieldNames() and log.count() == tables.job_runs.count()
    names = [r.name for r in spark.read.parquet(space.table_path("private/pseudonyms")).collect()]
    texts = log.select("user_name", "job_description", "job_name", "job_cmd", "row_sha2").distinct().collect()
    found = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, names)) + r")(?!\w)")
    assert names and not any(found.search(t) for r in texts for t in r if t)

    def matches(runs, tools, staff):
        key = [runs[c].eqNullSafe(tools[c]) for c in ("user_name", "job_description")]
        return (runs.join(tools, key).count(), runs.select("user_name", "job_description").distinct().count(),
                staff.alias("a").join(staff.alias("b"), F.col("a.directmanagerid") == F.col("b.user_name")).count())

    released = [spark.read.parquet(space.table_path(f"released/{t}")) for t in ("tool_log", "staff_directory")]
    assert matches(log, *released) == matches(tables.job_runs, tables.tool_log, tables.staff_directory)
