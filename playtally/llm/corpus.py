"""Corpus table readers and settings shared by the corpus queries and pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm.tokens import tokenize_documents

GOOD_FROM, TOXIC_FROM = 0.3, 0.5

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<table_name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set whose labels are reserved for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def load_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Load ``label_col`` from the ``labels`` table as ``label``, excluding held-out documents."""
    labels = table(spark, folder, "labels").where(~is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Run ``tokenize_documents`` and add ``ids_crc32``. The folder defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    token_chunks = tokenize_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return token_chunks.withColumn("ids_crc32", F.crc32("ids"))
