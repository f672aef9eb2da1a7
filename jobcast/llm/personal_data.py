"""Personal data in texts: strict rules, and a boosted model for what they miss.

Rules with checks find e-mail addresses, IP addresses, payment cards and
international phone numbers.  Wider generators propose further, overlapping
candidates (numbers with separators, dotted numbers, anything around an @).
Gradient-boosted trees score these by format and context; they are trained on
candidates that a rule confirms against those that no rule does, without the
country codes by which the phone rule tells them apart.  Each
generator has its own threshold, set on held-out candidates for a required
precision, and a generator that never reaches it adds nothing.

Everything is built from column expressions, and the trees too run as one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.spans import after, before, count_of, ensemble, matches, spans_text
from jobcast.workspace import Workspace

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Anchored at the start of a run of their characters, so a long run is read once.
PATTERNS = {
    "email": f"(?:\\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++",
    "ip": "(?<![0-9])[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++",
    "card": "(?<![0-9])(?=(?:[0-9][ -]?){13}[0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": "\\+[0-9][ ().0-9-]+[0-9]",
}
#: High-recall generators of further candidates, by the kind they add.
WIDE = {
    "contact": "(?<![^\\s<(\\[\"'])[^\\s@<(\\[\"']{1,64}@[^\\s@]{2,255}",
    "address": "(?<![0-9A-Za-z.])[0-9]++(?:\\.[0-9]++){2,7}+",
    "account": "(?<![0-9A-Za-z])[0-9](?:[ -]?[0-9]){8,18}(?![0-9A-Za-z])",
    "telephone": "\\([0-9]{2,4}\\) ?[0-9]{3,4}[ -]?[0-9]{3,4}",
}
#: What tells the phone rule an international number; the model never sees it.
COUNTRY = "\\+[0-9]{1,3}[ .-]*$"
HINTS = ("mail|contact|write to", "phone|call|tel|fax|mobile", "card|visa|payment|account|iban", "address|host|server| ip",
         "token|key|secret|hash|version|build|isbn|order|invoice")
FEATURES = 17


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    def value(d: Column, i: Column) -> Column:
        twice = d.cast("int") * (1 + i % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, v: a + F.coalesce(v, F.lit(0))) % 10 == 0


def rule_spans(text: Column) -> Column:
    """Confirmed spans (start, rank, kind, end), by start and then in the order of KINDS."""
    def valid(kind: str) -> Callable[[Column], Column]:
        digits = lambda s: F.regexp_replace(s["found"], "[^0-9]+", "")
        return {
            "email": lambda s: F.lit(True),
            "ip": lambda s: s["found"].rlike(f"^{OCTET}(?:\\.{OCTET}){{3}}$"),
            "card": lambda s: F.when(F.length(digits(s)).between(14, 19), luhn(digits(s))).otherwise(False),
            "phone": lambda s: F.length(digits(s)).between(10, 15),
        }[kind]

    def spans(rank: int, kind: str) -> Column:
        good = F.filter(matches(text, PATTERNS[kind]), valid(kind))
        return F.transform(good, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    # most texts hold no digit, + or @ and need no search
    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int>>")
    needs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    number = text.rlike("[0-9]")
    found = [F.when(needs.get(k, number), spans(i, k)).otherwise(empty) for i, k in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def wide_spans(text: Column, rules: Column) -> Column:
    """Candidates of the wide generators with their features, whether a rule confirms them
    (``label``), and whether the rules can tell (``judged``): not for numbers without a country code."""
    def features(rank: int, s: Column) -> Column:
        found, lead = s["found"], F.regexp_replace(before(text, s["start"], 24), COUNTRY, "")
        digits = count_of(found, "0-9")
        values = [
            *[F.lit(1.0 if rank == i else 0.0) for i in range(len(WIDE))],
            F.length(found), digits, count_of(found, "A-Za-z"), count_of(found, " -"), count_of(found, "."),
            digits / F.length(found), lead.rlike("[\"'=:#]\\s*$"), after(text, s["end"], 1).rlike("[\"'%a-z]"),
            *[lead.rlike(words) for words in HINTS]]
        return F.array(*[v.cast("double") for v in values])

    def spans(rank: int, kind: str) -> Column:
        def describe(s: Column) -> Column:
            hit = F.exists(rules, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
            judged = hit | before(text, s["start"], 24).rlike(COUNTRY) if kind == "telephone" else F.lit(True)
            return F.struct(s["start"].alias("start"), F.lit(len(KINDS) + rank).alias("rank"), F.lit(kind).alias("kind"),
                            s["end"].alias("end"), hit.alias("label"), judged.alias("judged"), features(rank, s).alias("features"))
        return F.transform(matches(text, WIDE[kind]), describe)

    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, label: boolean, judged: boolean, features: array<double>>>")
    found = F.concat(*[spans(i, kind) for i, kind in enumerate(WIDE)])
    return F.when(text.rlike("[0-9@]"), found).otherwise(empty)


class PersonalDataModel:
    """Scores of wide candidates and the threshold of each kind."""

    def __init__(self, score: Callable[[list[Column]], Column], thresholds: dict[str, float]):
        self.score, self.thresholds = score, thresholds

    def accepts(self, candidate: Column) -> Column:
        score = self.score([candidate["features"][i] for i in range(FEATURES)])
        chosen = F.lit(False)
        for kind, least in self.thresholds.items():
            chosen = chosen | ((candidate["kind"] == kind) & (score >= least))
        return chosen & ~candidate["label"]


def fit_personal_data(texts: DataFrame, precision: float = 0.95, least: int = 20,
                      space: Workspace | None = None) -> PersonalDataModel | None:
    """Train on the candidates of all texts.

    A fifth of the texts is held out; on its candidates, each kind gets the lowest
    threshold with ``precision`` over at least ``least`` candidates.  Without
    both confirmed and other candidates there is no model (None).
    """
    space = space or Workspace(texts.sparkSession)
    known = texts.filter("text is not null").withColumn("rules", rule_spans(F.col("text")))
    candidates = known.select(F.xxhash64("text").alias("t"), F.explode(wide_spans(F.col("text"), F.col("rules"))).alias("c"))
    rows = candidates.filter("c.judged").select("t", "c.kind", F.col("c.label").cast("double").alias("label"),
                             *[F.col("c.features")[i].alias(f"f{i}") for i in range(FEATURES)])
    rows = space.write(rows, "candidates")
    held = F.pmod(F.col("t"), F.lit(5)) == 0
    train = rows.filter(~held)
    if train.select("label").distinct().count() < 2:
        return None
    names = [f"f{i}" for i in range(FEATURES)]
    assembled = VectorAssembler(inputCols=names, outputCol="features").transform(train).select("label", "features")
    score = ensemble(GBTClassifier(maxIter=10, maxDepth=3, seed=1).fit(assembled))
    scored = rows.filter(held).select("kind", "label", F.round(score([F.col(n) for n in names]), 3).alias("score"))
    steps = scored.groupBy("kind", "score").agg(F.sum("label").alias("good"), F.count("*").alias("n"))
    thresholds: dict[str, float] = {}
    totals: dict[str, list[float]] = {}
    for row in steps.orderBy(F.desc("score")).collect():
        total = totals.setdefault(row["kind"], [0, 0])
        total[0], total[1] = total[0] + row["good"], total[1] + row["n"]
        if total[1] >= least and total[0] >= precision * total[1]:
            thresholds[row["kind"]] = row["score"] - 0.0005
    return PersonalDataModel(score, thresholds)


def find_personal_data(text: Column, model: PersonalDataModel | None, rules: Column) -> Column:
    """All spans (start, rank, kind, end) of a text whose ``rule_spans`` are ``rules``."""
    if model is None or not model.thresholds:
        return rules
    more = F.transform(F.filter(wide_spans(text, rules), model.accepts), lambda c: F.struct(
        c["start"].alias("start"), c["rank"].alias("rank"), c["kind"].alias("kind"), c["end"].alias("end")))
    return F.array_sort(F.concat(rules, more))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count once."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        mark = F.concat(done["text"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        covered = s["start"] < done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(covered, done["text"]).otherwise(mark).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(spans, start, step, lambda d: F.concat(d["text"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def documents_with_spans(docs: DataFrame, text_col: str = "text", space: Workspace | None = None) -> DataFrame:
    """Personal data of whole texts.

    Returns one row per input row: ``row`` (all columns of ``docs``, whatever
    their names), text, rules (confirmed spans) and spans (with those that the
    model adds), each an array of (start, rank, kind, end) in code points, end
    exclusive.  Null texts count as empty and have no spans; repeated rows get
    the same spans; an empty table gives an empty result.
    """
    model = fit_personal_data(docs.select(F.col(text_col).alias("text")), space=space)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("rules", rule_spans(F.col("text")))
    return rows.withColumn("spans", find_personal_data(F.col("text"), model, F.col("rules")))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = documents_with_spans(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("row.doc_id", *map(count, KINDS), F.sha2(spans_text(F.col("rules")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
