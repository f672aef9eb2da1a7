"""Every job with a reference statement returns what the statement returns.

The statements are plain DuckDB SQL over the same Parquet tables, written in
the unoptimised form (join-then-rank for the as-of join, OR-join for the
milestone map, full-row UNION for resolution), so they check the Spark plans'
rewrites.  Keyword jobs are also checked with a lower frequency threshold,
since at small scales no tool reaches the default of 200 rows.
"""

from __future__ import annotations

import os

import pytest

from jobcast.config import Workload
from jobcast.plans import dataset, features, log
from jobcast.plans.workload import RuntimeWorkload
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _odd_root():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return path if os.path.isdir(path) else data_dir("sf0.001")


LOW = 20  # frequency threshold at which sf0.01 has about ten frequent tools

KEYWORD_CASES = {
    "frequent_tools": (lambda w: w.frequent_tools, dataset.FREQUENT_TOOLS_SQL),
    "top_words_per_tool": (
        lambda w: w.top_words.select("tool", "word", "occurrences", "rank"),
        dataset.TOP_WORDS_PER_TOOL_SQL,
    ),
    "keyword_precision": (
        lambda w: w.keyword_precision.select("tool", "word", "with_word", "with_tool", "precision"),
        dataset.KEYWORD_PRECISION_SQL,
    ),
    "keyword_dictionary": (lambda w: w.keyword_dictionary, dataset.KEYWORD_DICTIONARY_SQL),
    "keyword_owner": (lambda w: w.keyword_owner.select("keyword", "tool"), dataset.KEYWORD_OWNER_SQL),
    "tag_tools": (
        lambda w: w.training_sets.select("row_sha2", "job_description", "user_name", "split", "tool_extracted"),
        dataset.TAG_TOOLS_SQL,
    ),
}


@pytest.fixture(scope="module")
def low_threshold_workload(spark):
    return RuntimeWorkload(spark, data_dir("sf0.01"), Workload(min_tool_rows=LOW), persist=True)


@pytest.mark.parametrize("name", sorted(KEYWORD_CASES))
def test_keywords_match_reference_sql(spark, low_threshold_workload, name):
    build, sql = KEYWORD_CASES[name]
    n = assert_same(build(low_threshold_workload), duck(data_dir("sf0.01")), sql.replace("> 200", f"> {LOW}"))
    assert n > 0


def test_dictionary_learns_more_than_self_keywords(low_threshold_workload):
    d = low_threshold_workload.keyword_dictionary
    assert d.where("tool <> keyword").count() > 0


def test_learn_keywords_equals_stepwise_dictionary(low_threshold_workload):
    from jobcast.operators import keywords

    w = low_threshold_workload
    whole = keywords.learn_keywords(w.split_rows.where("split = 'train'"), w.cfg)
    assert sorted(whole.collect()) == sorted(w.keyword_dictionary.collect())
