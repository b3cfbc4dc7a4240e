"""Stratified train, validation and test splitting."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, xxhash64

from riskloom.config import SEED
from riskloom.functions.money import is_fraud
from riskloom.operators.quantiles import Rank, values_at_ranks


@dataclass(frozen=True)
class SplitConfig:
    test_share: Decimal = Decimal("0.2")
    validation_share: Decimal = Decimal("0.25")
    """Fraction of the non-test rows used for validation."""
    seed: int = SEED

    def n_test(self, n_rows: Column) -> Column:
        return F.round(n_rows * lit(self.test_share)).cast("bigint")

    def n_held_out(self, n_rows: Column) -> Column:
        """Return the combined number of test and validation rows."""
        n_test = self.n_test(n_rows)
        return n_test + F.round((n_rows - n_test) * lit(self.validation_share)).cast(
            "bigint"
        )


DEFAULT_SPLIT = SplitConfig()


def labelled(payments: DataFrame) -> DataFrame:
    return payments.filter(col("class").isin(0, 1))


def stratified_split(
    payments: DataFrame, id_col: str, split: SplitConfig = DEFAULT_SPLIT
) -> DataFrame:
    """Return the labelled payments with a `split` column, in exact proportions within each class.

    Each row's id is hashed, which is collision-free for 64-bit ids. Two order statistics of the hashes per class serve
    as the split cutoffs. The payments themselves are never shuffled, and the result is independent of partitioning.
    """
    df = labelled(payments)
    row_hash = xxhash64(lit(split.seed), col(id_col))
    held_out_share = split.test_share + (1 - split.test_share) * split.validation_share
    ranks = [
        Rank(split.n_test, float(split.test_share)),
        Rank(split.n_held_out, float(held_out_share)),
    ]
    cutoff_rows = values_at_ranks(
        df.select("class", row_hash.alias("draw")), "draw", ranks, ["class"]
    ).collect()

    def within_cutoff(rank_index: int) -> Column:
        cutoffs = {
            row["class"]: row.at_rank for row in cutoff_rows if row.target == rank_index
        }
        return row_hash <= when(is_fraud(), lit(cutoffs.get(1))).otherwise(
            lit(cutoffs.get(0))
        )

    return df.withColumn(
        "split",
        when(within_cutoff(0), "test")
        .when(within_cutoff(1), "validation")
        .otherwise("train"),
    )


def split_summary(df: DataFrame) -> DataFrame:
    return df.groupBy("split").agg(
        count("*").alias("n_rows"), count_if(is_fraud()).alias("n_fraud")
    )


@dataclass(frozen=True)
class ClassBalance:
    n_legit: int
    n_fraud: int

    def __post_init__(self) -> None:
        if not (self.n_legit and self.n_fraud):
            raise ValueError(
                f"training needs both classes, but has {self.n_legit} legit and {self.n_fraud} fraud rows"
            )

    @classmethod
    def of(cls, df: DataFrame, split: SplitConfig | None = None) -> "ClassBalance":
        """Count labelled rows per class. If `split` is given, count only those it would assign to training."""
        counts = [count_if(col("class") == label) for label in (0, 1)]
        return cls(
            *df.agg(*(n - split.n_held_out(n) if split else n for n in counts)).first()
        )

    @property
    def n_rows(self) -> int:
        return self.n_legit + self.n_fraud

    @property
    def ratio(self) -> float:
        """The legit-to-fraud ratio, which is the fraud class weight that balances the two classes."""
        return self.n_legit / self.n_fraud

    @property
    def candidate_weights(self) -> list[float]:
        """Fraud class weights for tuning: the full ratio, four successive halvings and a fixed moderate weight."""
        return [*(self.ratio / 2**exponent for exponent in range(5)), 10.0]
