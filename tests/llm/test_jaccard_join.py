import random
import re

import pytest

from riskloom.llm import queries
from riskloom.llm.jaccard_join import (
    SetSimilarity,
    drop_near_duplicates,
    similar_documents,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    brute_force_component_labels,
    lower,
    generate_text,
    table,
    add_conflicting_columns,
    replace_random_words,
)


def brute_force_clusters(
    texts: dict[int, str], shingle_size: int = 5, min_percent: int = 75
) -> list[tuple]:
    def get_shingles(text: str) -> set[str]:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {
            " ".join(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        } - {""}

    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return 0 < min_percent * (len(a) + len(b) - overlap) <= 100 * overlap

    doc_ids = list(texts)
    shingle_sets = list(map(get_shingles, texts.values()))
    return [
        (doc_ids[i], len(shingle_sets[i]), doc_ids[label])
        for i, label in enumerate(
            brute_force_component_labels(shingle_sets, is_similar)
        )
    ]


def test_corpus_clusters_match_brute_force(spark, data_dir, texts):
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_clusters(texts)


def test_clustering_handles_threshold_boundaries_chains_and_shared_passages(spark):
    words = generate_text(0, 300).split()
    passage = generate_text(1, 60)
    texts = [
        " ".join(words[:44]),
        " ".join(words[:34]),
        " ".join(words[50:94]),
        " ".join(words[50:83]),
    ]
    texts += [" ".join(words[start : start + 84]) for start in range(100, 200, 10)]
    texts += [f"{passage} {generate_text(seed, seed)}" for seed in range(2, 40)]
    texts += [
        replace_random_words(generate_text(50, 120), seed % 5, seed)
        for seed in range(60)
    ]
    texts += ["One\ttwo", "one TWO\n", "one two two", "É", "é", "one two"]
    actual = collect_sorted_rows(similar_documents(table(spark, texts)))
    assert actual == brute_force_clusters(dict(enumerate(texts)))
    assert [component for _, _, component in actual[:4]] == [0, 0, 2, 3]


@pytest.mark.parametrize(
    "similarity", [SetSimilarity(1, 70, 4), SetSimilarity(2, 40, 1)]
)
def test_candidate_filters_keep_all_similar_pairs_with_frequent_words(
    spark, similarity
):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 8)))
        for _ in range(120)
    ]
    expected = brute_force_clusters(
        dict(enumerate(texts)), similarity.shingle_words, similarity.min_percent
    )
    assert (
        collect_sorted_rows(similar_documents(table(spark, texts), similarity))
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        None,
        "",
        " \n",
        "",
        long_text,
        long_text + " end",
        (None, "a b"),
        (None, "alone"),
        *[(7, "a b")] * 2,
        (7, "other"),
    ]
    documents_df = add_conflicting_columns(table(spark, rows))
    assert collect_sorted_rows(similar_documents(documents_df)) == [
        (None, 1, None),
        (None, 1, 7),
        *[(doc_id, 0, doc_id) for doc_id in range(4)],
        (4, 99_996, 4),
        (5, 99_997, 4),
        *[(7, 1, 7)] * 3,
    ]
    expected_df = table(spark, [*rows[:5], (None, "alone"), (7, "a b"), (7, "other")])
    assert collect_sorted_rows(
        drop_near_duplicates(documents_df)
    ) == collect_sorted_rows(add_conflicting_columns(expected_df))
    assert similar_documents(table(spark, [])).collect() == []
