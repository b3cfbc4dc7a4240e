import random

from pyspark.sql import functions as F
from pyspark.sql.functions import encode

from riskloom.llm import line_dedup, queries
from riskloom.llm.components import filter_by_keys
from riskloom.llm.line_dedup import LineSimilarity, dedup_lines
from tests.comparing import (
    count_operator_output_rows,
    collect_sorted_rows,
    sum_shuffle_metric,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    brute_force_component_labels,
    generate_text,
    table,
    add_conflicting_columns,
    replace_random_words,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(1, len(line) - 7))}


def get_representative_lines(lines: list[str]) -> set[str]:
    labels = brute_force_component_labels(
        list(map(shingles, lines)), lambda a, b: len(a & b) / len(a | b) >= 0.8
    )
    return {lines[label] for label in labels}


def test_dedup_approximates_brute_force(spark):
    originals = [generate_text(seed, 20 + 2 * seed) for seed in range(30)]
    lines = originals * 2 + [
        replace_random_words(line, 1 + n % 5, n)
        for n, line in enumerate(originals * 11)
    ]
    random.Random(0).shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = collect_sorted_rows(dedup_lines(table(spark, texts)))

    retained_lines = [
        line for _, text, _ in result for line in text.split("\n") if line
    ]
    expected = get_representative_lines(lines)
    assert retained_lines == [
        line for line in dict.fromkeys(lines) if line in retained_lines
    ]
    assert sum(n_removed for _, _, n_removed in result) == len(lines) - len(
        retained_lines
    )
    assert expected <= set(retained_lines)
    n_near_duplicates = len(set(lines)) - len(expected)
    assert (
        n_near_duplicates > 100
        and len(retained_lines) - len(expected) <= 0.02 * n_near_duplicates
    )


def test_recall_is_high_for_short_lines_at_similarity_threshold(spark):
    lengths = [length for length in (12, 17, 27, 42, 77) for _ in range(300)]
    originals = [
        generate_text(seed, 40)[:length] for seed, length in enumerate(lengths)
    ]
    near_duplicates = [line[: -(len(line) - 7) // 5] for line in originals]
    assert all(
        len(shingles(duplicate)) / len(shingles(line)) == 0.8
        for line, duplicate in zip(originals, near_duplicates)
    )
    removed_counts = dict(
        collect_sorted_rows(
            dedup_lines(table(spark, originals + near_duplicates)),
            "doc_id",
            "n_removed_lines",
        )
    )
    assert not any(removed_counts[doc_id] for doc_id in range(len(originals)))
    detected_lengths = [
        length
        for doc_id, length in enumerate(lengths, len(originals))
        if removed_counts[doc_id]
    ]
    recall = {length: detected_lengths.count(length) / 300 for length in lengths}
    assert min(recall.values()) >= 0.95, recall


def test_keeps_only_first_of_transitively_similar_lines(spark):
    words = generate_text(0, 160).split()
    chain = [" ".join(words[start : start + 100]) for start in (30, *range(0, 60, 3))]
    assert collect_sorted_rows(
        dedup_lines(table(spark, chain), keep_emptied=False)
    ) == [(0, chain[0], 0)]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 50_000)
    rows = [
        None,
        "",
        "hi\n\n \nho\nhi\n",
        long_text,
        long_text + " end\nnew 🙂",
        "ho",
        (None, "ho"),
        *[(7, "twice\nhi")] * 2,
    ]
    result_df = dedup_lines(add_conflicting_columns(table(spark, rows)))
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
        "n_removed_lines",
    ]
    assert collect_sorted_rows(result_df, "doc_id", "text", "n_removed_lines") == [
        (None, "ho", 0),
        (0, None, 0),
        (1, "", 0),
        (2, "hi\n\n \n", 2),
        (3, long_text, 0),
        (4, "new 🙂", 1),
        (5, "", 1),
        *[(7, "twice", 1)] * 2,
    ]
    assert dedup_lines(table(spark, [])).collect() == []


def test_removes_duplicate_lines_from_corpus(spark, data_dir, texts):
    result = dict(
        collect_sorted_rows(
            queries.deduplicated_lines(spark, data_dir), "doc_id", "text"
        )
    )
    retained_lines = [
        line for text in result.values() for line in text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line for text in texts.values() for line in text.split("\n") if line.strip()
    }
    assert list(result) == list(texts)
    assert (
        len(set(retained_lines)) == len(retained_lines) > 0.9 * len(distinct_lines)
        and set(retained_lines) < distinct_lines
    )


def test_filters_most_non_candidate_lines_before_shuffle(spark, as_if_large):
    lines_df = spark.range(20_000).selectExpr("xxhash64(id) AS node", "id")
    candidates_df = filter_by_keys(
        lines_df, spark.range(0, 20_000, 100).selectExpr("xxhash64(id) AS node"), "node"
    )
    assert sorted(row.id for row in candidates_df.collect()) == list(
        range(0, 20_000, 100)
    )
    assert sum_shuffle_metric(candidates_df, "shuffleRecordsWritten") < 20_000 / 5


def test_minhash_covers_all_shingles_without_exploding_one_row_per_shingle(spark):
    lines = [
        generate_text(length, 200)[:length]
        for length in (*range(1, 30), 400, 401, 402, 403)
    ]
    signatures_df = line_dedup._one_permutation_minhash(
        line_dedup._distinct_lines(table(spark, lines)), LineSimilarity(), 5
    )
    bin_minima = {
        (row.doc_id, n): row[f"bin_{n}"]
        for row in signatures_df.collect()
        for n in range(32)
    }

    shingles_df = table(
        spark,
        [
            (doc_id, shingle)
            for doc_id, line in enumerate(lines)
            for shingle in shingles(line)
        ],
    )
    expected = dict.fromkeys(
        (doc_id, n) for doc_id in range(len(lines)) for n in range(32)
    )
    for doc_id, shingle_hash in reversed(
        collect_sorted_rows(shingles_df, "doc_id", F.hash(encode("text", "UTF-16BE")))
    ):
        expected[doc_id, shingle_hash >> 27 & 31] = shingle_hash % 2**27 - 2**31
    assert bin_minima == expected
    assert (
        count_operator_output_rows(signatures_df, "Generate") < shingles_df.count() / 3
    )
