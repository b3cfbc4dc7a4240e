import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from riskloom.llm import queries
from riskloom.llm.quality import (
    DIMENSIONS,
    fit_quality_model,
    fit_temperature,
    filter_by_quality,
    fit_word_vectors,
)
from riskloom.session import create_local_df
from riskloom.sources.tables import table_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed: int) -> str:
    # Synthetic low-quality text.
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def test_held_out_predictions_meet_accuracy_and_brier_score_targets(
    spark, data_dir, texts
):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert sorted(scores.doc_id) == list(texts)
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        pq.read_table(table_path(data_dir, "labels")).to_pandas()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.93
    assert ((held_out.score - held_out.quality) ** 2).mean() <= 0.06


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, tmp_path):
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        table_path(tmp_path, "labels")
    )
    documents_df = spark.read.parquet(table_path(data_dir, "documents"))
    documents_df = documents_df.withColumns({"lang": lit("?"), "source": lit("?")})
    documents_df.repartition(11).write.parquet(table_path(tmp_path, "documents"))
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, data_dir))


def test_words_with_same_neighbours_share_context_vector(spark):
    context_vectors = fit_word_vectors(
        table(spark, ["the cat sleeps", "the dog sleeps", "alone"])
    )[:, :DIMENSIONS]
    _, counts = np.unique(
        context_vectors[context_vectors.any(axis=1)], axis=0, return_counts=True
    )
    assert list(counts) == [2, 2]


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert 2.7 < fit_temperature(3 * logits, labels) < 3.3


def test_handles_edge_case_rows(spark):
    training_texts = [
        generate_text(seed, 40) if seed % 2 else make_spam_text(seed)
        for seed in range(80)
    ]
    labels = [(seed, seed % 2) for seed in range(80)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (100, 0),
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, generate_text(0, 100_000)),
        (None, make_spam_text(90)),
        *[(103, generate_text(91, 40))] * 2,
    ]
    model = fit_quality_model(
        table(spark, training_texts + edge_cases),
        create_local_df(spark, labels, LABEL_SCHEMA),
        max_rows=60,
    )

    documents_df = add_conflicting_columns(table(spark, edge_cases))
    scores = [
        score
        for _, score in collect_sorted_rows(
            documents_df.select("doc_id", model.score("text"))
        )
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] < 0.5 < scores[4] == scores[5] and scores[1] == scores[2]
    expected = [
        row
        for row, score in zip(collect_sorted_rows(documents_df), scores)
        if score >= 0.5
    ]
    assert collect_sorted_rows(filter_by_quality(documents_df, model)) == expected


def test_scores_default_to_half_with_empty_training_data(spark):
    model = fit_quality_model(
        table(spark, []), create_local_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted_rows(
        table(spark, ["some text", None]).select(model.score("text"))
    ) == [(0.5,), (0.5,)]
    assert filter_by_quality(table(spark, []), model).collect() == []
