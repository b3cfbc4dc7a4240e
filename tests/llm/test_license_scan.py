from riskloom.llm import queries, queries_sql
from riskloom.llm.license_scan import scan_licenses
from riskloom.llm.license_templates import LicenseTemplate
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns


def find_license_spans(spark, texts: list, *templates) -> list[list[tuple]]:
    rows = sorted(scan_licenses(table(spark, texts), *templates).collect())
    return [
        [
            (span.label, span.start, span.end, round(span.similarity, 2))
            for span in row.spans
        ]
        for row in rows
    ]


def test_license_report_phrases_match_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(queries_sql.LICENSE_PHRASES)
    report = queries.license_report(spark, data_dir).toArrow()
    assert_same_rows(report.select(expected.column_names), expected)
    for row in report.to_pylist():
        assert set(filter(None, row["base_labels"].split(","))) <= set(
            row["labels"].split(",")
        )
        assert 0.7 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_phrases_require_exact_token_match(spark):
    texts = ["CC-BY, cc cc by\ncc_by", "all rights are reserved", "écc by; cc byé"]
    texts += ["general public", "ALL rights. Reserved"]
    assert find_license_spans(spark, texts) == [
        [("cc-by", 0, 2, 1), ("cc-by", 3, 5, 1), ("cc-by", 5, 7, 1)],
        [],
        [],
        [],
        [("reserved", 0, 3, 1)],
    ]


def test_nearby_alignment_diagonals_are_merged_and_verified(spark):
    notice = generate_text(0, 20).split()
    texts = [
        ["before", *notice[:10], "two", "more", *notice[10:]],
        notice[:8] + notice[9:],
        notice + notice,
        notice[:10] + generate_text(1, 30).split() + notice[10:],
        notice[10:] + notice[:10],
        notice[:12],
    ]
    assert find_license_spans(
        spark, list(map(" ".join, texts)), [LicenseTemplate("own", " ".join(notice))]
    ) == [
        [("own", 1, 23, 0.91)],
        [("own", 0, 19, 0.95)],
        [("own", 0, 20, 1), ("own", 20, 40, 1)],
        [],
        [],
        [],
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000) + " Released under the MIT License."
    documents_df = add_conflicting_columns(
        table(
            spark,
            [None, "", long_text, (None, "cc by"), *[(5, "cc by")] * 2, (5, "other")],
        )
    )
    assert collect_sorted_rows(
        scan_licenses(documents_df), "doc_id", "n_words", "spans.label"
    ) == [
        (None, 2, ["cc-by"]),
        (0, 0, []),
        (1, 0, []),
        (2, 100_005, ["mit"]),
        (5, 1, []),
        *[(5, 2, ["cc-by"])] * 2,
    ]
    assert scan_licenses(table(spark, [])).collect() == []
