"""Preparing the documents of a data folder for language-model training, stage by stage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.llm.decontamination import remove_benchmark_passages
from mercato.llm.mixing import position_documents
from mercato.llm.near_duplicates import drop_near_duplicates
from mercato.llm.sharding import shard_positioned_documents
from mercato.llm.toxicity import remove_toxic_documents
from mercato.session import job_dir

#: Each stage takes the session, the documents that the stage before it kept, and the data folder.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", remove_benchmark_passages),
    ("mixing", position_documents),
    ("sharding", shard_positioned_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is written before the next reads it.

    Every run writes to a folder of its own, so that a failed run leaves earlier output alone.
    """
    folder = job_dir(spark, data_dir, f"corpus_pipeline/{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
