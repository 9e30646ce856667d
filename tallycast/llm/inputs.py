"""Load the inputs of the corpus jobs: the documents table and tokenizer vocabularies."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallycast.llm.encoding import Vocabulary
from tallycast.sources.tables import read_table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table.

    Text processing is CPU-intensive, so the table is repartitioned if it has fewer partitions than there are cores.
    """
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(num_cores)
        if documents.rdd.getNumPartitions() < num_cores
        else documents
    )


def load_vocabulary(
    spark: SparkSession, file_name: str, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.load(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
    )
