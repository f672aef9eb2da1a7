"""Keyword dictionary: learn which command words signal which software tool.

Training rows whose tool set was observed in the tool log are *labelled*.
Tools seen on enough labelled rows are *frequent*.  For each frequent tool,
the most common command words among rows whose label contains the tool's
characters are candidates, and a candidate becomes a keyword when most
commands containing it used the tool.  Every frequent tool is also its own
keyword.  The dictionary is a small table, one row per (tool, keyword).
Labelled rows may be held once with their number in the column ``copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.copies import COPIES, copies_of
from jobcast.functions.text import WORD_CHARACTER, tokenize, tool_label
from jobcast.workspace import Workspace

NO_TOOL = "None"


def labelled_rows(train: DataFrame) -> DataFrame:
    """Train rows with an observed tool set, with its canonical label."""
    return train.where(F.col("tool").isNotNull()).select(
        "job_cmd", "tool", tool_label(F.col("tool")).alias("tool_list"), copies_of(train).alias(COPIES)
    )


def frequent_tools(labelled: DataFrame, min_count: int) -> DataFrame:
    """Tools (leading blanks removed) on more than ``min_count`` labelled rows."""
    return (
        labelled.select(F.explode(F.array_distinct(F.transform("tool", lambda t: F.ltrim(t)))).alias("tool"), copies_of(labelled).alias(COPIES))
        .groupBy("tool")
        .agg(F.sum(COPIES).alias("rows"))
        .where(F.col("rows") > min_count)
    )


def _chars(c: F.Column) -> F.Column:
    """The distinct characters of a string, in order."""
    return F.array_sort(F.array_distinct(F.filter(F.split(c, "", -1), lambda ch: ch != "")))


def match_labels(labels: DataFrame, tools: DataFrame, cfg: Workload) -> DataFrame:
    """(tool_list, tool) pairs where the label holds every character of the tool.

    With ``cfg.tool_match == "exact"`` the label must list the tool itself,
    which is an equi-join on the label's elements.
    Otherwise both sides are reduced to their distinct character sets.  A
    tool's set meets the label sets that hold its last character, is compared
    with those as a whole, and the pairs of sets are joined back by equality.
    An empty tool name has no characters, so every label matches it.
    """
    tool_names = tools.select("tool")
    if cfg.tool_match == "exact":
        listed = labels.select("tool_list", F.explode(F.array_distinct(F.split("tool_list", "@", -1))).alias("tool"))
        return listed.join(tool_names, "tool").select("tool_list", "tool")
    tool_sets = tool_names.select("tool", _chars(F.col("tool")).alias("_need"))
    label_sets = labels.select("tool_list", _chars(F.col("tool_list")).alias("_have"))
    last = F.coalesce(F.array_max("_need"), F.lit(""))
    needs = tool_sets.select("_need", last.alias("_ch")).distinct()
    haves = label_sets.select("_have").distinct().withColumn("_ch", F.explode(F.array_union(F.array(F.lit("")), "_have")))
    pairs = needs.join(haves, "_ch").where(F.size(F.array_except("_need", "_have")) == 0).select("_need", "_have")
    return label_sets.join(pairs, "_have").join(tool_sets, "_need").select("tool_list", "tool")


def top_words_per_tool(labelled: DataFrame, tools: DataFrame, cfg: Workload, k: int | None = None) -> DataFrame:
    """The ``k`` most frequent command words among each frequent tool's rows.

    Word counts are first reduced per (label, word), so the work per tool is
    over distinct labels, not rows; the top-k filter is applied per map task
    before the shuffle by tool.  Ties go to the smaller word.
    """
    k = cfg.top_words if k is None else k
    label_words = (
        labelled.select("tool_list", F.explode(tokenize(F.col("job_cmd"))).alias("word"), copies_of(labelled).alias(COPIES))
        .groupBy("tool_list", "word")
        .agg(F.sum(COPIES).alias("_n"))
    )
    pairs = match_labels(labelled.select("tool_list").distinct(), tools, cfg)
    counts = label_words.join(pairs, "tool_list").groupBy("tool", "word").agg(F.sum("_n").alias("occurrences"))
    by_count = Window.partitionBy("tool").orderBy(F.desc("occurrences"), F.asc("word"))
    return counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)


def command_key() -> F.Column:
    """A short digest that stands for a command, which may be many kilobytes long."""
    return F.sha2("job_cmd", 256)


def tokens_holding(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """(token, word) pairs where the token contains the word.

    A word meets the tokens that hold its first three characters (or all, if
    it is shorter), so no token is compared with every word.  ``words`` are few.
    """
    starts = F.transform(F.sequence(F.lit(1), F.length("token")), lambda i: F.array(
        *[F.substring(F.col("token"), i, F.lit(n)) for n in (1, 2, 3)]))
    places = tokens.select("token", F.explode(F.array_distinct(F.flatten(starts))).alias("_start"))
    heads = words.select("word", F.substring("word", 1, 3).alias("_start"))
    return places.join(F.broadcast(heads), "_start").where(F.col("token").contains(F.col("word"))).select("token", "word")


def keyword_precision(labelled: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per candidate (tool, word): labelled rows whose command contains the word,
    and the share of them whose label lists the tool.

    A candidate holds word characters only, so it can only lie inside one run
    of them.  Commands with the same runs and label, which differ in numbers and
    signs only, are therefore counted as one.  They are written once and known
    by a number, so that neither texts nor digests travel with their many runs.
    Runs are as many as the log has words, so they meet in a merge join; only
    the candidates, a few dozen per tool, are broadcast.
    """
    runs = F.regexp_extract_all("job_cmd", F.lit(WORD_CHARACTER + "+"), F.lit(0))
    rows = labelled.where(F.col("job_cmd").isNotNull()).select(
        F.array_sort(F.array_distinct(runs)).alias("_runs"), "tool_list", copies_of(labelled).alias("_rows"))
    commands = rows.groupBy("_runs", "tool_list").agg(F.sum("_rows").alias("_rows"))
    commands = Workspace(labelled.sparkSession).write(commands.withColumn("_cmd", F.monotonically_increasing_id()), "commands")
    tokens = commands.select("_cmd", "tool_list", "_rows", F.explode("_runs").alias("token"))
    holding = tokens_holding(tokens.select("token").distinct(), candidates.select("word").distinct())
    found = tokens.join(holding.hint("merge"), "token").groupBy("_cmd", "word").agg(F.first("tool_list").alias("tool_list"), F.first("_rows").alias("_rows"))
    by_label = found.groupBy("word", "tool_list").agg(F.sum("_rows").alias("_n"))
    hits = by_label.join(F.broadcast(candidates.select("tool", "word")), "word")
    lists_tool = F.array_contains(F.split(F.col("tool_list"), "@", -1), F.col("tool"))
    return (
        hits.groupBy("tool", "word")
        .agg(F.sum("_n").alias("with_word"), F.sum(F.when(lists_tool, F.col("_n")).otherwise(0)).alias("with_tool"))
        .withColumn("precision", F.col("with_tool") / F.col("with_word"))
    )


def keyword_dictionary(tools: DataFrame, precision: DataFrame, min_precision: float) -> DataFrame:
    """Words whose precision exceeds ``min_precision``, plus each tool itself."""
    learned = precision.where(F.col("precision") > min_precision).select("tool", F.col("word").alias("keyword"))
    own = tools.select("tool", F.col("tool").alias("keyword"))
    return learned.unionByName(own).distinct()


def learn_keywords(train: DataFrame, cfg: Workload) -> DataFrame:
    """The whole dictionary from training rows: frequent tools, candidates, precision.

    Each step is written, as later steps read it several times.
    """
    space = Workspace(train.sparkSession)
    labelled = space.write(labelled_rows(train), "labelled")
    tools = space.write(frequent_tools(labelled, cfg.min_tool_rows), "frequent_tools")
    candidates = space.write(top_words_per_tool(labelled, tools, cfg), "top_words")
    return space.write(keyword_dictionary(tools, keyword_precision(labelled, candidates), cfg.min_precision), "keyword_dictionary")


def keyword_owner(dictionary: DataFrame) -> DataFrame:
    """One owning tool per keyword: the greatest tool listing it."""
    return dictionary.groupBy("keyword").agg(F.max("tool").alias("tool"))


def tag_commands(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``tool_extracted``: owning tools of the command's whole-word keywords.

    The distinct words of each command are matched against the keywords, of
    which a tool has a few dozen at most, and the tags are joined back to every
    row by the command's digest.  There are as many tags as commands, so that
    join is a merge join and keeps them off the driver.
    """
    words = rows.select(command_key().alias("_cmd"), F.explode(F.array_distinct(tokenize(F.col("job_cmd")))).alias("keyword"))
    hits = words.join(F.broadcast(owners), "keyword")
    tags = hits.groupBy("_cmd").agg(F.array_join(F.array_sort(F.collect_set("tool")), "@").alias("_tags"))
    tagged = rows.withColumn("_cmd", command_key()).join(tags.hint("merge"), "_cmd", "left")
    return tagged.select(*rows.columns, F.coalesce(F.col("_tags"), F.lit(NO_TOOL)).alias("tool_extracted"))
