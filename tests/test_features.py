import numpy as np
import pytest
from pyspark.sql.functions import rand

from riskloom.models import features, splitting
from riskloom.models.features import FeatureScaler
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.comparing import collect_sorted_rows
from tests.made_up import payment, make_raw_transactions_df


def make_labelled_ids_df(spark, n_rows: int, n_fraud: int):
    return spark.range(n_rows).selectExpr("id", f"smallint(id < {n_fraud}) AS class")


@pytest.mark.parametrize(
    ("n_fraud", "sizes"),
    [
        (1, {"train": 1}),
        (2, {"train": 1, "validation": 1}),
        (3, {"train": 1, "validation": 1, "test": 1}),
    ],
)
def test_split_sizes_round_half_up_for_small_classes(spark, n_fraud, sizes):
    split_df = splitting.stratified_split(
        make_labelled_ids_df(spark, 50, n_fraud), "id"
    )
    assert dict(split_df.where("class = 1").groupBy("split").count().collect()) == sizes


def test_large_split_is_exact_and_independent_of_id_order_and_partitioning(
    spark, as_if_large
):
    ids_df = make_labelled_ids_df(spark, 100_003, 173)
    split_df = splitting.stratified_split(ids_df, "id")
    summary_df = splitting.split_summary(split_df)
    assert collect_sorted_rows(summary_df) == [
        ("test", 20_001, 35),
        ("train", 60_001, 103),
        ("validation", 20_001, 35),
    ]
    assert split_df.where("id < 50000 AND split = 'test'").count() == pytest.approx(
        10_000, rel=0.03
    )
    assert split_df.exceptAll(
        splitting.stratified_split(ids_df.orderBy(rand(1)).repartition(3), "id")
    ).isEmpty()
    assert (
        split_df.exceptAll(
            splitting.stratified_split(ids_df, "id", splitting.SplitConfig(seed=1))
        ).count()
        > 40_000
    )


def test_split_excludes_unlabelled_rows(spark):
    split_df = splitting.stratified_split(
        make_raw_transactions_df(spark, payment(1), payment(2, None), payment(3, 2)),
        "source_row_id",
    )
    assert collect_sorted_rows(split_df, "source_row_id", "split") == [(1, "train")]


def test_features_match_reference_implementation(spark, awkward_dir):
    train_df = splitting.labelled(read_table(spark, awkward_dir, "raw_transactions"))
    result_pdf = (
        FeatureScaler.fit(train_df)
        .transform(read_table(spark, awkward_dir, "scoring_transactions"))
        .toPandas()
    )
    expected = brute_force.build_feature_matrix(result_pdf, train_df.toPandas())
    np.testing.assert_allclose(np.stack(result_pdf.features), expected, atol=1e-9)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    df = make_raw_transactions_df(
        spark, *(payment(v1=value, v2=0.1) for value in (1.0, 2.0, 3.0))
    )
    vectors = np.array(
        [row.features for row in FeatureScaler.fit(df).transform(df).collect()]
    )
    assert vectors[:, 0] == pytest.approx([-1.224745, 0, 1.224745])
    assert not vectors[:, 1:].any()


def test_scaler_standardises_extreme_values_without_overflow(spark):
    df = make_raw_transactions_df(
        spark, payment(v1=-1.7e308, v2=1.0), payment(v1=1.7e308, v2=3.0)
    )
    assert [
        row.features[:2] for row in FeatureScaler.fit(df).transform(df).collect()
    ] == [[-1, -1], [1, 1]]


def test_feature_order_is_stable_with_reordered_missing_or_extra_columns(spark):
    train_df = make_raw_transactions_df(
        spark, payment(v1=1.0, age=20), payment(v1=3.0, age=40, geo_area="South")
    )
    scoring_df = spark.createDataFrame(
        [(40, 0.9, 3.0)], "age int, risk_score double, v1 double"
    )
    vector = FeatureScaler.fit(train_df).transform(scoring_df).first().features
    assert {position: value for position, value in enumerate(vector) if value} == {
        0: 1,
        32: 1,
        35: -1,
        36: -1,
    }


def test_one_hot_encodes_high_cardinality_geo_area(spark):
    replicated_df = (
        make_raw_transactions_df(spark, payment())
        .drop("geo_area")
        .selectExpr("*", "explode(sequence(0, 10000)) AS number")
    )
    train_df = replicated_df.selectExpr(
        "*", "format_string('%05d', number) AS geo_area"
    )
    last_area_df = make_raw_transactions_df(spark, payment(geo_area="10000"))
    vector = FeatureScaler.fit(train_df).transform(last_area_df).first().features
    assert (
        len(vector) == len(features.VALUE_FEATURES) + 10_001
        and vector[-2] < 0 < vector[-1]
    )
    one_hot = (
        features.encode_categories(last_area_df, list(features.count_areas(train_df)))
        .first()
        .geo_one_hot
    )
    assert one_hot == [0] * 10_000 + [1]
