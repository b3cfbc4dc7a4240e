"""Transform payments into standardised feature vectors, using only statistics fitted on the training data.

Features are listed explicitly, so labels, ids, arrival times and earlier model outputs can't leak into them.
"""

import json
import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    lit,
    posexplode,
    stddev_pop,
    when,
)

from riskloom.functions.parsing import is_finite
from riskloom.schemas import COMPONENTS, CUSTOMER_TYPES, TRANSACTION_TYPES
from riskloom.session import run_concurrently, create_local_df

# Listed in feature vector order. The one-hot area indicators come after these.
VALUE_FEATURES = [
    *COMPONENTS,
    "amount",
    "transaction_type",
    "time_days",
    "customer_type",
    "age",
    "is_3ds",
    "is_tokenized",
]
CATEGORIES = {"transaction_type": TRANSACTION_TYPES, "customer_type": CUSTOMER_TYPES}
AREA_PREFIX = "geo_area_"
# After dividing by this factor, even the largest double can be squared without overflow.
_OVERFLOW_SCALE = 2.0**600

SCALER_SCHEMA = "feature_idx int, feature_name string, n_present bigint, mean_value double, scale_value double"


def _numeric_feature_sql(name: str) -> str:
    """Return a SQL expression for the feature's numeric value. Unknown categories map to null."""
    if name not in CATEGORIES:
        return name
    return f"CASE {name} {' '.join(f'WHEN {value!r} THEN {code}' for code, value in enumerate(CATEGORIES[name]))} END"


def count_areas(train_df: DataFrame) -> dict[str, int]:
    """Count rows per area, sorted by code point. The keys form the one-hot vocabulary, with one per vector element."""
    return dict(
        sorted(train_df.dropna(subset="geo_area").groupBy("geo_area").count().collect())
    )


def _constant_array(values: list, element_type: str) -> Column:
    """Build an array literal from JSON, which the optimizer parses once. `lit` would call the JVM for every element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def encode_categories(payments: DataFrame, areas: list[str]) -> DataFrame:
    """Add a `_code` per category column, and `geo_one_hot` over `areas`: all zeros for a null or unseen area."""
    codes = {f"{name}_code": expr(_numeric_feature_sql(name)) for name in CATEGORIES}
    one_hot = F.transform(
        _constant_array(areas, "string"),
        lambda area: area.eqNullSafe(col("geo_area")).cast("int"),
    )
    return payments.withColumns({**codes, "geo_one_hot": one_hot})


@dataclass(frozen=True)
class FeatureStats:
    name: str
    n_present: int = 0
    mean: float = 0.0
    scale: float = 1.0
    """The population standard deviation, or 1 if all values are equal."""


def _compute_feature_stats(
    train_df: DataFrame, condition: Column, scale: float = 1.0
) -> tuple[int, int, list[FeatureStats]]:
    """Compute the row count, the count matching `condition` and the `VALUE_FEATURES` statistics in one pass.

    Values are divided by `scale` before aggregation. Moments that overflow are recomputed with `_OVERFLOW_SCALE`.
    """
    features_sql = ", ".join(
        f"double({_numeric_feature_sql(name)})" for name in VALUE_FEATURES
    )
    value = when(is_finite(col("col")), col("col") / scale)
    counts = [count("*"), count_if("is_marked"), count(value)]
    moments = (
        train_df.select(
            condition.alias("is_marked"), posexplode(expr(f"array({features_sql})"))
        )
        .groupBy("pos")
        .agg(*counts, avg(value), stddev_pop(value), F.min(value), F.max(value))
    )
    n_rows, n_matching, features = 0, 0, [FeatureStats(name) for name in VALUE_FEATURES]
    for (
        position,
        n_rows,
        n_matching,
        n_present,
        mean,
        stddev,
        min_value,
        max_value,
    ) in moments.collect():
        if min_value != max_value:
            features[position] = FeatureStats(
                VALUE_FEATURES[position], n_present, mean * scale, stddev * scale or 1.0
            )
        elif n_present:
            features[position] = FeatureStats(
                VALUE_FEATURES[position], n_present, min_value * scale
            )

    overflowed = [
        not math.isfinite(feature.mean + feature.scale) for feature in features
    ]
    if scale == 1 and any(overflowed):
        *_, rescaled = _compute_feature_stats(train_df, condition, _OVERFLOW_SCALE)
        features = [
            fallback if failed else stats
            for stats, fallback, failed in zip(features, rescaled, overflowed)
        ]
    return n_rows, n_matching, features


@dataclass(frozen=True)
class FeatureScaler:
    """Standardise a model's ordered features using the fitted mean and scale of each."""

    features: tuple[FeatureStats, ...]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "FeatureScaler":
        """Fit the scaler. Null, non-finite and unknown values count as missing and are excluded from the moments."""
        return cls.fit_and_count(train_df, lit(False))[0]

    @classmethod
    def fit_and_count(
        cls, train_df: DataFrame, condition: Column
    ) -> tuple["FeatureScaler", int, int]:
        """Fit the scaler and count rows by `condition` in the same pass. Return `(scaler, n_other, n_matching)`."""
        (n_rows, n_matching, features), area_counts = run_concurrently(
            train_df.sparkSession,
            [
                lambda: _compute_feature_stats(train_df, condition),
                lambda: count_areas(train_df),
            ],
        )
        for area, n_in_area in area_counts.items():
            mean = n_in_area / n_rows
            features.append(
                FeatureStats(
                    AREA_PREFIX + area,
                    n_rows,
                    mean,
                    math.sqrt(mean * (1 - mean)) or 1.0,
                )
            )
        return cls(tuple(features)), n_rows - n_matching, n_matching

    def transform(self, payments: DataFrame) -> DataFrame:
        """Add `features`, imputing missing values and columns with 0 (the training mean). Supports streaming."""
        values = self.features[: len(VALUE_FEATURES)]
        indicators = self.features[len(VALUE_FEATURES) :]
        input_columns = set(payments.columns)

        def scale_sql(feature: FeatureStats) -> str:
            value_sql = f"double({_numeric_feature_sql(feature.name) if feature.name in input_columns else 'NULL'})"
            return f"if(abs({value_sql}) < double('inf'), ({value_sql} - {feature.mean!r}D) / {feature.scale!r}D, 0D)"

        areas = _constant_array(
            [feature.name.removeprefix(AREA_PREFIX) for feature in indicators], "string"
        )
        area = col("geo_area") if "geo_area" in input_columns else lit(None)
        off, on = (
            _constant_array([(value - f.mean) / f.scale for f in indicators], "double")
            for value in (0, 1)
        )
        # The lambda also excludes this projection from whole-stage codegen, which would generate a single method
        # too large for the JVM to JIT-compile and run ten times slower.
        one_hot = F.transform(
            areas,
            lambda name, index: when(name == area, on[index]).otherwise(off[index]),
        )
        return payments.withColumn(
            "features",
            concat(expr(f"array({', '.join(map(scale_sql, values))})"), one_hot),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, *astuple(feature))
            for position, feature in enumerate(self.features)
        ]
        return create_local_df(spark, rows, SCALER_SCHEMA)

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> "FeatureScaler":
        return cls(tuple(FeatureStats(*row[1:]) for row in sorted(stats_df.collect())))
