"""Detect license notices by diagonal voting, using only DataFrame operations.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for its diagonal: its
document position minus its template position. A verbatim notice puts all matches on one diagonal, while an inserted or
deleted word shifts later matches to an adjacent one, so nearby diagonals are merged. A merged span is accepted if it
contains enough of the template's words in order.

Only the matches are shuffled, never the texts. Null and empty texts have no words or spans, and long texts are not
truncated. Rows with null or duplicate ids are scanned normally. Empty input produces an empty result.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from riskloom.llm.text import document_key, word_count, words


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    """Return every template's n-grams of `gram_words` words. A shorter template yields a single n-gram."""
    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    schema = "array<struct<template: int, label: string, text: string, min_similarity: double>>"
    return (
        spark.range(1, numPartitions=1)
        .select(inline(from_json(lit(templates_json), schema)))
        .withColumn("words", words("text"))
        .withColumns(
            {"length": size("words"), "width": least(size("words"), lit(gram_words))}
        )
        .filter(col("length") > 0)
        .withColumn("place", explode(sequence(lit(0), col("length") - col("width"))))
        .withColumn("gram", F.slice("words", col("place") + 1, col("width")))
        .withColumn("gram_hash", xxhash64("gram"))
        .drop("text", "words")
    )


def _match_ngrams(documents: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Join document and template n-grams on their hash, then compare the words to rule out collisions."""
    widths = template_ngrams.agg(collect_set("width")).first()[0] or [1]
    hashes = [
        xxhash64(*[get("words", col("position") + n) for n in range(width)])
        for width in widths
    ]
    document_ngrams = (
        documents.select(document_key(), words("text").alias("words"))
        .select("key", "words", posexplode_outer("words").alias("position", "word"))
        .select("key", "words", "position", explode(array(*hashes)).alias("gram_hash"))
    )
    # Safe to broadcast: the templates already fit in driver memory and do not grow with the corpus.
    return (
        document_ngrams.join(broadcast(template_ngrams), "gram_hash")
        .filter(F.slice("words", col("position") + 1, col("width")) == col("gram"))
        .withColumn("diagonal", col("position") - col("place"))
    )


def _chain_matches(matches: Column, width: Column) -> Column:
    """Chain matches that advance in both document and template, returning `start`, `end` and matched `n_words`."""

    def make_chain(
        start: Column, end: Column, template_end: Column, n_words: Column
    ) -> Column:
        return struct(
            start.alias("start"),
            end.alias("end"),
            template_end.alias("template_end"),
            n_words.alias("n_words"),
        )

    def extend_chain(acc: Column, match: Column) -> Column:
        end = match["position"] + width
        template_end = match["place"] + width
        n_new_words = least(width, end - acc["end"], template_end - acc["template_end"])
        extended = make_chain(
            acc["start"], end, template_end, acc["n_words"] + n_new_words
        )
        return when(n_new_words > 0, extended).otherwise(acc)

    return aggregate(
        matches,
        make_chain(matches[0]["position"], lit(0), lit(0), lit(0)),
        extend_chain,
    )


def _verified_spans(matches: DataFrame, max_shift: int) -> DataFrame:
    group_cols = ["key", "template", "label", "min_similarity", "length", "width"]
    diagonals = matches.groupBy(*group_cols, "diagonal").agg(
        collect_set(struct("position", "place")).alias("matches")
    )

    # A shift within a span cannot exceed the number of unmatched words the template allows.
    allowed_shift = least(
        lit(max_shift), ceil((1 - col("min_similarity")) * col("length"))
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    starts_new_span = col("diagonal") - lag("diagonal").over(window) > allowed_shift
    merged = (
        diagonals.withColumn("is_apart", starts_new_span)
        .withColumn("span", count_if("is_apart").over(window))
        .groupBy(*group_cols, "span")
        .agg(sort_array(flatten(collect_list("matches"))).alias("matches"))
        .withColumn("chain", _chain_matches(col("matches"), col("width")))
    )
    similarity = col("chain.n_words") / greatest(
        "length", col("chain.end") - col("chain.start")
    )
    return merged.filter(similarity >= col("min_similarity")).select(
        "key",
        struct(
            "chain.start",
            "chain.end",
            "template",
            "label",
            similarity.alias("similarity"),
        ).alias("span"),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `spans` of `(start, end, template, label, similarity)` for each input row.

    Spans are sorted by these fields. `start` and `end` are zero-based word offsets with `end` exclusive, and `template`
    is an index into `templates`. Similarity is the number of matched words divided by the span length or the template
    length, whichever is greater. `max_shift` is the maximum number of words inserted or deleted at any one position.
    """
    matches = _match_ngrams(
        documents, _template_ngrams(documents.sparkSession, templates, gram_words)
    )
    spans = (
        _verified_spans(matches, max_shift)
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
    return (
        documents.select(document_key(), word_count("text").alias("n_words"))
        .join(spans, "key", "left")
        .select("key.doc_id", "n_words", coalesce("spans", array()).alias("spans"))
    )
