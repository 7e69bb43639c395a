"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents its
predecessor kept and the folder of the tables, and returns a table: all but the
last one documents with the columns they came with, the last one the packed
sequences. ``run`` writes each step's result to the session's shared folder and
hands the written table on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import without_contamination
from orderlens.llm.encoding import tokenizer_json
from orderlens.llm.jaccard_join import one_of_each
from orderlens.llm.packing import pack_documents
from orderlens.llm.secret_scan import mask_secrets, train_network
from orderlens.llm.store import stored
from orderlens.llm.toxicity import train_toxicity, without_toxic
from orderlens.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Bytes that Spark hands to a Python worker at once. By default only rows are counted, however long their texts are.
BATCH_BYTES = 4_000_000


def in_small_batches(stage: Stage) -> Stage:
    """The same step with batches of bounded size, so that what workers hold does
    not grow with the texts. A bound that the session has already is kept. The
    session keeps the setting, as the result is computed later."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
            spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return bounded


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored as toxic go."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in texts are masked; every document stays."""
    return mask_secrets(docs, train_network(docs))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left, in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_json(), end_id=0, room=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
