"""Clean a document table and pack it for training, stage by stage.

Each stage takes what the one before it kept, as written to Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflow.llm.neardup import keep_one_of_each_group
from feedflow.llm.packing import pack_documents
from feedflow.llm.pii import redact_personal_data
from feedflow.llm.quality import apply_quality_rules
from feedflow.llm.text import read_documents
from feedflow.llm.tokens import tokenizer_path
from feedflow.llm.toxicity import add_toxicity, fit_toxicity, labelled_documents
from feedflow.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    judged = apply_quality_rules(docs.withColumn("_row", F.struct(*docs.columns)))
    return judged.filter("kept").select("_row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    model = fit_toxicity(labelled_documents(spark, tables_dir))
    return add_toxicity(docs, model, name="_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The places of all documents' pieces in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result stays in a folder of this run."""
    path = run_dir(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for i, (name, stage) in enumerate(STAGES):
        at = f"{path}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(at)
        docs = spark.read.parquet(at)
    return docs
