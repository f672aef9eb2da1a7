"""Secrets in texts: candidate tokens filtered by a random forest.

A candidate is a long run of token characters.  The forest judges it by its
length, how often its characters change class, how much of it common words
cover, what kind of path or source it stands in and the words around it.  It
learns from labelled findings; ``assigned_findings`` derives such findings from
a corpus that has none, by taking values assigned to a credential name.

Everything is built from column expressions, and the trees too run as one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.spans import after, before, count_of, ensemble, matches, spans_text
from jobcast.workspace import Workspace

CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
NAMES = "token|secret|passw(?:or)?d|api[_-]?key|access[_-]?key|private[_-]?key|credential|auth"
#: What stands between a credential name and its value, in code, settings and JSON.
ASSIGNS = f"(?:{NAMES})[\"'`]?\\s*[=:]\\s*[\"'`]?"
HARMLESS = "commit|sha(?:1|256)?|md5|checksum|digest|revision|uuid|example|dummy|test"
FEATURES = 14


def candidates(text: Column, path: Column, words: list[str]) -> Column:
    """Candidate tokens (start, end, found) with their features, and whether each
    holds digits and is assigned to a credential name.  ``words`` is the dictionary."""
    covered = f"(?:{'|'.join(words)})" if words else "(?!)"

    def describe(s: Column) -> Column:
        token, lead, tail = s["found"], before(text, s["start"], 40), after(text, s["end"], 20)
        size = F.length(token)
        shape = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(
            token, "[a-z]+", "."), "[A-Z]+", ","), "[0-9]+", ";"), "+/_-", "")
        values = [
            size, count_of(token, "0-9") / size, count_of(token, "A-Z") / size, count_of(token, "a-z") / size,
            count_of(token, "g-zG-Z") / size, F.length(shape) / size,
            1 - F.length(F.regexp_replace(F.lower(token), covered, "")) / size,
            F.coalesce(F.lower(path), F.lit("")).rlike("test|example|doc|lock|fixture"), token.contains("/"),
            lead.rlike("[=:]\\s*[\"'`]?$"), lead.rlike("[\"'`]$") & tail.rlike("^[\"'`]"),
            lead.rlike(NAMES), lead.rlike(HARMLESS), tail.rlike(HARMLESS)]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("secret").alias("kind"),
                        F.array(*[v.cast("double") for v in values]).alias("features"),
                        (lead.rlike(f"{ASSIGNS}$") & (values[1] > 0.1)).alias("assigned"))

    return F.transform(matches(text, CANDIDATE), describe)


def common_words(texts: DataFrame, most: int = 200) -> list[str]:
    """The ``most`` frequent plain words of 4 to 12 letters, over all texts."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("w")).filter("length(w) between 4 and 12")
    counts = words.groupBy("w").count().orderBy(F.desc("count"), "w").limit(most)
    return sorted((r["w"] for r in counts.collect()), key=lambda w: (-len(w), w))


def assigned_findings(docs: DataFrame, words: list[str], most_texts: int = 50_000) -> DataFrame:
    """Findings (features, label) from rows (text, path): a candidate with digits that is
    assigned to a credential name counts as a secret, any other doesn't.

    Secrets are looked for in all texts, since few may hold one, and other
    candidates in about ``most_texts`` texts, drawn by hash.  Where more texts
    than that assign credentials, as many of them are enough to train on."""
    assigns = F.col("text").rlike(f"(?i){ASSIGNS}[A-Za-z0-9+/_-]{{16}}")
    n, n_assigns = docs.agg(F.count("*"), F.count_if(assigns)).first()
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003))
    any_text, assigning = (drawn < min(1.0, most_texts / max(k, 1)) * 1_000_003 for k in (n, n_assigns))
    rows = docs.filter(any_text | (assigning & assigns))
    found = rows.select(any_text.alias("drawn"), F.explode(candidates(F.col("text"), F.col("path"), words)).alias("c"))
    return found.filter("drawn or c.assigned").select("c.features", F.col("c.assigned").cast("double").alias("label"))


def fit_secrets(findings: DataFrame, trees: int = 20, space: Workspace | None = None) -> Callable[[Column], Column] | None:
    """Train the forest on (features, label); returns the share of trees that call
    a candidate a secret, or None unless both labels occur."""
    space = space or Workspace(findings.sparkSession)
    names = [f"f{i}" for i in range(FEATURES)]
    rows = space.write(findings.select("label", *[F.col("features")[i].alias(n) for i, n in enumerate(names)]), "findings")
    if rows.select("label").distinct().count() < 2:
        return None
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(rows).select("label", "features")
    model = RandomForestClassifier(numTrees=trees, maxDepth=5, featureSubsetStrategy="sqrt", seed=1).fit(assembled.coalesce(4))
    votes = ensemble(model)
    return lambda c: votes([c["features"][i] for i in range(FEATURES)]) / float(trees)


def scan_secrets(docs: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", findings: DataFrame | None = None, space: Workspace | None = None) -> DataFrame:
    """Find secrets in whole texts.

    Returns one row per input row: doc_id, n_candidates, and secrets, an array
    of (start, end, kind, score) in code points, end exclusive, for candidates
    that at least ``least`` of the trees call a secret.  ``findings``
    (features, label) are labelled candidates; without them they are derived
    from ``docs``.  If they don't hold both labels, there is nothing to learn
    from, and candidates with digits that are assigned to a credential name are
    reported with a score of 1.  Null texts count as empty; repeated rows get
    the same result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.col(path_col).cast("string").alias("path"))
    words = common_words(rows.select("text"))
    vote = fit_secrets(assigned_findings(rows, words) if findings is None else findings, space=space)
    vote = vote or (lambda c: c["assigned"].cast("double"))
    found = rows.select("doc_id", candidates(F.col("text"), F.col("path"), words).alias("found"))
    scored = F.transform("found", lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"), vote(c).alias("score")))
    return found.select("doc_id", F.size("found").cast("long").alias("n_candidates"),
                        F.filter(scored, lambda c: c["score"] >= least).alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and positions of the secrets in every document."""
    found = scan_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_candidates", F.size("secrets").cast("long").alias("n_secrets"),
                        spans_text(F.col("secrets")).alias("secrets"))
