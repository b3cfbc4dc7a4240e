from riskloom.llm.__main__ import main
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import table


def test_writes_report_as_parquet(spark, tmp_path):
    # Fake credential for testing.
    table(spark, ["password = made-up", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["secret_report", str(tmp_path), f"{tmp_path}/report"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"), "doc_id", "spans"
    ) == [(0, "assign:0:18"), (1, "")]
