"""From raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder that also holds `labels` and `benchmark`.
Every stage except the last returns the retained documents with their input columns. See each operator's module for
how it handles null, empty and long texts, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from riskloom.llm import bpe, decontamination, jaccard_join, line_dedup, quality
from riskloom.llm.scratch import ScratchStorage
from riskloom.llm.tables import read_table, read_training_labels
from riskloom.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects."""
    return quality.filter_by_quality(
        docs, quality.fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first. Drop documents that lose all lines; update `n_chars` if present."""
    deduped_df = line_dedup.dedup_lines(docs, keep_emptied=False, count_as=None)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, Jaccard threshold 0.75)."""
    return jaccard_join.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark items."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids` and `n_tokens`, and whether the ids decode to the original text."""
    tokenizer = bpe.Tokenizer(spark, bpe.read_ranks())
    return docs.select(
        "doc_id", "text", tokenizer.round_trip("text").alias("tokens")
    ).select(
        "doc_id",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's `documents` table, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with ScratchStorage(spark) as scratch:
        for name, stage in filters:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return scratch.result(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    folders = parser.parse_args()
    run(build_session("corpus-pipeline"), folders.corpus).write.parquet(folders.output)
