import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskloom.session import create_local_df, materialize
from tests.comparing import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import generate_text, table, add_conflicting_columns

TEST_ITEM = generate_text(900, 30)
FOOTER = generate_text(901, 55)


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows: list, labels: list[tuple]) -> str:
        documents_df = table(spark, rows).withColumns(
            {"lang": lit(None).cast("string"), "source": lit("test")}
        )
        documents_df = add_conflicting_columns(
            documents_df.withColumn("n_chars", length("text").cast("long"))
        )
        documents_df.write.parquet(f"{tmp_path}/documents.parquet")
        create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        table(spark, [TEST_ITEM], "item_id").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_expected_documents(spark, write_corpus):
    clean = [generate_text(seed, 60) for seed in range(40)]
    # Synthetic low-quality documents.
    low_quality = [
        generate_text(seed, 60).upper().replace(" ", "!! ") for seed in range(40, 70)
    ]
    duplicate_or_contaminated = [
        (100, clean[0]),
        (101, clean[1].replace(" ", "\n", 30)),
        (102, f"{generate_text(102, 30)} {TEST_ITEM}"),
    ]
    with_footer = [
        (103, f"{generate_text(103, 20)}\n{FOOTER}"),
        (104, f"{generate_text(104, 20)}\n{FOOTER} too"),
    ]
    folder = write_corpus(
        clean + low_quality + duplicate_or_contaminated + with_footer,
        [(doc_id, int(doc_id < 40)) for doc_id in range(65)],
    )

    documents_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (range(40, 70), [100], [101], [102])
    ):
        expected_ids = sorted(
            set(collect_sorted_values(documents_df, "doc_id")) - set(removed_ids)
        )
        documents_df = materialize(stage(spark, documents_df, folder), name)
        assert collect_sorted_values(documents_df, "doc_id") == expected_ids, name
        assert documents_df.dtypes == input_df.dtypes
    expected_texts = [*clean, with_footer[0][1], generate_text(104, 20)]
    assert [
        row[1:]
        for row in collect_sorted_rows(documents_df, "doc_id", "text", "n_chars")
    ] == [(text, len(text)) for text in expected_texts]


def test_pipeline_handles_edge_case_rows(spark, write_corpus):
    folder = write_corpus(
        [None, "", generate_text(0, 50_000), (None, "no id"), *[(7, "twice")] * 2],
        [(None, 1), (0, None)],
    )
    tokens_df = corpus_pipeline.run(spark, folder).selectExpr(
        "doc_id", "n_tokens > 0", "round_trips"
    )
    assert collect_sorted_rows(tokens_df) == [
        (None, True, True),
        (0, False, True),
        (1, False, True),
        (2, True, True),
        (7, True, True),
    ]


def test_empty_corpus_produces_no_tokens(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([], [])).collect() == []
