"""Preparation of a training corpus: from raw documents to packed token windows.

Every stage takes the documents that its predecessor kept and returns documents with the same
columns; the last returns the pieces of the packed windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm.contamination import remove_leaks
from fxloom.llm.lines import remove_boilerplate
from fxloom.llm.packing import pack, tokenize, tokenizer_file
from fxloom.llm.shingles import keep_one_per_group
from fxloom.llm.toxicity import drop_toxic
from fxloom.sources.tables import new_run_folder


def _measured(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars``, if they have it, set to the length of their present text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model lets pass."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sites share; those that consist of such lines alone go."""
    cleaned = remove_boilerplate(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return _measured(cleaned.where(~emptied | F.col("text").isNull()).select(*[cleaned[c] for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; those that consist mostly of such passages go."""
    return _measured(remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in windows that keep the mixture of sources."""
    return pack(tokenize(docs, tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next begins."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
