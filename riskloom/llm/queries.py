"""Predefined reports over a directory of corpus tables. Each takes `(spark, data_dir)` and covers every document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from riskloom.llm import (
    bpe,
    chat,
    decontamination,
    edit_fingerprints,
    jaccard_join,
    license_scan,
    license_templates,
    line_dedup,
    quality,
    secret_scan,
    sharding,
)
from riskloom.llm.tables import (
    is_held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from riskloom.session import new_temp_path

N_SHARDS = 64


def _concat_distinct(values: Column) -> Column:
    """Cast an array's values to strings, then deduplicate, sort and join them with commas."""
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def edit_distance_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's edit fingerprint and its near-duplicate group by edit distance."""
    groups = edit_fingerprints.edit_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(F.hex("fingerprint")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, highest similarity and match positions for the three base phrases."""
    scanned = license_scan.scan_licenses(read_documents(spark, data_dir))
    base_spans = F.filter(
        "spans", lambda span: span["template"] < len(license_templates.PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).cast("long").alias("first_word"),
        array_max(base_spans["start"]).cast("long").alias("last_word"),
        _concat_distinct(base_spans["label"]).alias("base_labels"),
        _concat_distinct(col("spans.label")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, its matched items and a contamination flag."""
    documents = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_concat_distinct(col("item_ids")), 256).alias("items_sha256"),
        "contaminated",
    )


def token_report(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Report each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    tokens = bpe.Tokenizer(spark, bpe.read_ranks(ranks_path)).round_trip(
        "text", packed=True
    )
    encoded = read_documents(spark, data_dir).select("doc_id", tokens.alias("tokens"))
    return encoded.select(
        "doc_id",
        (length("tokens.ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of the matches for the three regex patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    scanned = read_documents(spark, data_dir).select(
        "doc_id", secret_scan.secret_spans("text").alias("found")
    )
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 shards in a new directory, then read back each document's shard and byte size."""
    output_path = output_dir or new_temp_path(spark, "shards")
    df = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        output_path,
        sharding.shard_names(N_SHARDS),
    )
    return df.select(
        "doc_id",
        "shard",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its near-duplicate group at a Jaccard threshold of 0.75."""
    return jaccard_join.similar_documents(read_documents(spark, data_dir))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as training texts, with the spans that contribute to the loss."""
    records = read_table(spark, data_dir, "conversations").withColumn(
        "record", chat.to_json_record("role", "text")
    )
    return chat.format_conversations(chat.normalize_turns(records))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the labels of the held-out third."""
    documents = read_documents(spark, data_dir)
    model = quality.fit_quality_model(documents, read_training_labels(spark, data_dir))
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
