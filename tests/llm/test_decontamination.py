import random

import pytest

from riskloom.llm import decontamination, queries, queries_sql
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns, words

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def brute_force_contamination(doc_id: int, text: str, items: list[str]) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in enumerate(map(words, items)):
        width = min(13, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        doc_id,
        len(doc_words),
        len(matched_positions),
        sorted(item_ids),
        0 < len(doc_words) <= 20 * len(matched_positions),
    )


def test_contamination_report_matches_sql(spark, data_dir, corpus_sql):
    assert_same_rows(
        queries.contamination_report(spark, data_dir).toArrow(),
        corpus_sql(queries_sql.CONTAMINATION),
    )


@pytest.mark.parametrize(
    "broadcast_limit", [decontamination.MAX_BROADCAST_FINGERPRINTS, 0]
)
def test_finds_all_ngrams_with_hash_ties_and_short_items(
    spark, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    rng = random.Random(0)

    def make_random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B", "é"], [10, 3, 1], k=n_words))

    items = [
        "rare",
        "é é",
        "é b é",
        *map(make_random_text, range(4, 24)),
        "a " * 15,
        "",
        None,
    ]
    texts = (
        [make_random_text(n % 90) for n in range(150)]
        + ["a " * 40, "so RARE"]
        + [f"x {item} y" for item in items]
        + items
    )
    result_df = find_contamination(table(spark, texts), table(spark, items, "item_id"))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        brute_force_contamination(*document, items) for document in enumerate(texts)
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text(0, 30).split()
    word_counts = [(247, 13), (248, 13), (5, 12)]
    texts = [
        f"{generate_text(1, n_clean)} {' '.join(item[5 : 5 + n_overlap])}"
        for n_clean, n_overlap in word_counts
    ]
    documents_df = add_conflicting_columns(table(spark, texts))
    benchmark_df = table(spark, [" ".join(item)], "item_id")
    actual = collect_sorted_rows(
        find_contamination(documents_df, benchmark_df),
        "doc_id",
        "spans.start",
        "spans.end",
        "contaminated",
    )
    assert actual == [
        (0, [247], [260], True),
        (1, [248], [261], False),
        (2, [], [], False),
    ]
    assert collect_sorted_rows(
        drop_contaminated(documents_df, benchmark_df)
    ) == collect_sorted_rows(documents_df.filter("doc_id > 0"))


def test_handles_edge_case_rows(spark):
    item = generate_text(0, 13)
    null_id_item = generate_text(1, 13)
    benchmark_df = table(
        spark, [(3, item), (3, item), (None, null_id_item), (4, None)], "item_id"
    )
    documents_df = table(
        spark,
        [
            None,
            "",
            f"{generate_text(2, 100_000)} {item}",
            (None, null_id_item),
            *[(5, item)] * 2,
            (5, "clean"),
        ],
    )
    assert collect_sorted_rows(
        find_contamination(add_conflicting_columns(documents_df), benchmark_df),
        *RESULT_COLUMNS,
    ) == [
        (None, 13, 13, [], True),
        (0, 0, 0, [], False),
        (1, 0, 0, [], False),
        (2, 100_013, 13, [3], False),
        (5, 1, 0, [], False),
        *[(5, 13, 13, [3], True)] * 2,
    ]
    assert find_contamination(table(spark, []), benchmark_df).collect() == []
    assert drop_contaminated(documents_df, table(spark, [], "item_id")).count() == 7
