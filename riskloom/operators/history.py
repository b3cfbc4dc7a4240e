"""Latest-record lookups on the append-only score history tables.

Each history is shuffled once, on the fact key, and the join to the facts reuses that partitioning.
A fact has at most one row per run, so the fact key cannot be skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from riskloom.operators.joins import lookup_join
from riskloom.operators.ranking import first_per_group
from riskloom.schemas import FACT_KEY, RUN_KEY
from riskloom.session import checkpoint


def newest_first() -> list[Column]:
    """Return the sort order that puts the latest run first, breaking ties by highest version in code point order."""
    return [desc("scored_at"), desc("model_version")]


def get_latest_per_fact(history_df: DataFrame) -> DataFrame:
    """Return the latest row for each fact in a model or anomaly score history."""
    return first_per_group(history_df, FACT_KEY, newest_first())


def with_latest_score(
    facts: DataFrame, scores: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each fact to its latest score. Use `how="left"` to keep unscored facts."""
    return facts.join(get_latest_per_fact(scores), FACT_KEY, how)


def with_latest_anomaly_flags(facts: DataFrame, anomaly_scores: DataFrame) -> DataFrame:
    """Add `iforest_flag` and `lof_flag` from each fact's latest anomaly row, or null if it has none."""
    return facts.join(
        get_latest_per_fact(anomaly_scores).select(
            *FACT_KEY, "iforest_flag", "lof_flag"
        ),
        FACT_KEY,
        "left",
    )


def with_score_per_version(facts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per fact and model version that scored it, with that version's latest score."""
    latest_scores = first_per_group(
        scores.repartition(*FACT_KEY), [*FACT_KEY, "model_version"], [desc("scored_at")]
    )
    return facts.join(latest_scores, FACT_KEY)


def filter_to_incoming_runs(history_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Filter the history to the runs in `incoming_df`, since only those can have conflicting keys."""
    runs = checkpoint(incoming_df.select(*RUN_KEY).distinct())
    return lookup_join(history_df, runs, RUN_KEY, "semi", spread_by="transaction_id")
