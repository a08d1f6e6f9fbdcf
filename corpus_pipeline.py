"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains ``labels`` and ``benchmark``. Every stage except the last preserves its input schema.
Null text is treated as an empty string, and empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import corpus
from playtally.llm.credentials import redact_credentials
from playtally.llm.decontamination import drop_contaminated
from playtally.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from playtally.llm.packing import pack, sequences
from playtally.llm.quality import fit_quality, filter_by_quality_score
from playtally.runtime import staging
from playtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    model = fit_quality(docs, corpus.load_training_labels(spark, sf_dir, "quality"))
    return filter_by_quality_score(docs, model, corpus.GOOD_FROM)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more."""
    return drop_contaminated(docs, corpus.table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust ``n_chars`` by the change in length. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_credentials(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    redacted = redact_credentials(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    packed = pack(corpus.tokenize_with_checksums(docs), corpus.SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate Parquet tables in the shared folder."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = corpus.table(spark, sf_dir, "documents")
    with staging(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing materializes its chunks, so the result stays valid after staging is cleaned up.
        return packing_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder")
    arguments = parser.parse_args()
    sequences(run(build_session(), arguments.corpus)).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
