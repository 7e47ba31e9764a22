"""Turns raw documents into a training corpus, one written stage after the other.

Each stage takes (spark, docs, folder), works on all that the one before kept, and returns
documents again.  The last adds mix_weight and mix_copies, how often training takes a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm import toxicity
from tripstack.llm.benchmark_leaks import find_leaks
from tripstack.llm.queries import mixed
from tripstack.llm.repeated_passages import remove_repeats
from tripstack.llm.similarity_join import one_of_each
from tripstack.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier doesn't call toxic."""
    weights = toxicity.fit(toxicity.with_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return toxicity.score(docs, weights).where("score < 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that recur; n_chars follows the text."""
    text = F.col("kept").alias("text")
    own = {"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("rest.n_chars")).cast("long").alias("n_chars")}
    return remove_repeats(docs, layout=True).select(*[own.get(c, F.col("rest")[c].alias(c)) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents drawn for the training mix."""
    return mixed(docs).where("mix_copies > 0")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents, each written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
