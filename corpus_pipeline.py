"""The corpus pipeline: documents in, packed training sequences out.

``STAGES`` lists the stages in order.  Each takes (spark, docs, folder) and
returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import jobs, mixing, near_duplicates, packing, quality_network, repeated_passages
from tessera.session import run_dir


def drop_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network, trained on the labels in ``root``, doesn't reject."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    net = quality_network.fit_quality_network(docs, labels, ~jobs.held_out())
    return quality_network.keep_good(docs, net)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    cleaned = repeated_passages.remove_repeated_passages(docs).select("doc.*")
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each source near its target weight: documents are repeated or left out."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of power-of-two length."""
    return packing.power_of_two_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("drop_junk", drop_junk),
    ("drop_near_duplicates", drop_near_duplicates),
    ("remove_repeats", remove_repeats),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
