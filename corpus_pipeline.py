"""From raw documents to packed training sequences.

Stages run in order, each on all rows that the one before kept.  Between
stages the documents are written as Parquet and read back, so a lost executor
never costs more than the stage at hand.

    from pyspark.sql import SparkSession
    import corpus_pipeline

    spark = SparkSession.builder.getOrCreate()
    sequences = corpus_pipeline.run(spark, "hdfs:///corpus")   # holds documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.llm.language import UNKNOWN, fit_languages, identify_languages
from jobcast.llm.mixing import mix_sources, write_out
from jobcast.llm.packing import pack_documents
from jobcast.llm.personal_data import documents_with_spans, redact
from jobcast.llm.shingle_join import without_near_duplicates
from jobcast.workspace import Workspace


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Bring the length column in line with the texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language: those that are null or hold no letter."""
    model = fit_languages(docs.select(F.col("doc_id").alias("key"), "lang", "text"))
    labelled = identify_languages(docs, model, {"row": F.struct("*")})
    return labelled.filter(F.col("lang_pred") != UNKNOWN).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five words, 80 %)."""
    return without_near_duplicates(docs, size=5, percent=80)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data with its kind."""
    found = documents_with_spans(docs)
    text = F.when(F.size("spans") > 0, redact(F.col("text"), F.col("spans"))).otherwise(F.col("row.text"))
    return _with_lengths(found.select(F.col("row").withField("text", text).alias("row")).select("row.*"))


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source up to its target: repeated, whole or in part."""
    return _with_lengths(write_out(mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return pack_documents(docs, window=1024)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("mix", mixed),
    ("pack", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``{root}/documents.parquet``."""
    space = Workspace(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.write(stage(spark, docs, root), f"stage-{number}")
    return docs
