"""Training jobs. Models are fit on the train set and tuned on the validation set; the test set is only for evaluation."""

from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_from_unix_date,
    element_at,
    floor,
    lit,
    unix_date,
)

from riskloom.config import COSTS, Costs
from riskloom.evaluation import distributions, metrics, thresholds
from riskloom.functions.decisions import classifier_flag
from riskloom.functions.money import is_fraud, with_risk_columns
from riskloom.models.classifier import BOOSTING, Boosting, RiskModel, TrainingSet
from riskloom.models.splitting import (
    DEFAULT_SPLIT,
    ClassBalance,
    SplitConfig,
    labelled,
    split_summary,
    stratified_split,
)
from riskloom.operators.quantiles import exact_quantiles
from riskloom.session import checkpoint, run_concurrently, create_local_df, materialize
from riskloom.sources.publishing import new_edition, write_tables


@dataclass(frozen=True)
class WeightSearchResult:
    model: RiskModel
    """The lowest-cost candidate, before threshold tuning."""
    selected: int
    results: DataFrame
    validation_scores: DataFrame
    """One score per validation row and `candidate_no`."""


def search_class_weight(
    split_df: DataFrame,
    id_col: str,
    boosting: Boosting = BOOSTING,
    costs: Costs = COSTS,
) -> WeightSearchResult:
    """Train one model per candidate fraud class weight and select the one with the lowest validation cost."""
    group_cols = ["candidate_no"]
    training_set = TrainingSet.prepare(split_df.filter("split = 'train'"), id_col)
    weights = training_set.balance.candidate_weights
    models = training_set.fit_each(weights, boosting)

    validation_df = training_set.scaler.transform(
        split_df.filter("split = 'validation'")
    )
    for candidate_no, model in enumerate(models, 1):
        validation_df = model.score_features(validation_df, f"score_{candidate_no}")
    stack_args = ", ".join(
        f"{candidate_no}, score_{candidate_no}"
        for candidate_no in range(1, len(models) + 1)
    )
    stack_expr = f"stack({len(models)}, {stack_args}) AS (candidate_no, risk_score)"
    scores = materialize(
        validation_df.selectExpr(id_col, "class", "amount", stack_expr),
        "validation-scores",
    )
    scores = with_risk_columns(scores, costs)

    class_counts = scores.groupBy(*group_cols).agg(
        count_if(~is_fraud()).alias("n_val_legit"),
        count_if(is_fraud()).alias("n_val_fraud"),
    )
    medians = exact_quantiles(
        scores.filter(is_fraud()), "risk_score", {"fraud_median": 0.5}, group_cols
    )
    min_costs = thresholds.cheapest_point(
        thresholds.cost_curve(scores, group_cols, thresholds.QUICK_GRID, costs),
        group_cols,
    )
    candidate_metrics = checkpoint(
        class_counts.join(medians, group_cols, "left").join(min_costs, group_cols)
    )
    best = candidate_metrics.orderBy("min_cost", "candidate_no").first()
    if best is None:
        raise ValueError("choosing a class weight needs validation rows")
    results = candidate_metrics.select(
        "candidate_no",
        element_at(lit(weights), col("candidate_no")).alias("pos_weight"),
        "n_val_legit",
        "n_val_fraud",
        "fraud_median",
        col("threshold").alias("best_threshold"),
        "min_cost",
        "fp",
        "fn",
        (col("candidate_no") == best.candidate_no).alias("is_selected"),
    )
    return WeightSearchResult(
        models[best.candidate_no - 1], best.candidate_no, results, scores
    )


@dataclass(frozen=True)
class TrainingRun:
    model: RiskModel
    rows: DataFrame
    """The labelled payments with their `split` column."""
    scores: DataFrame
    """The persisted scores: each payment's ID, `class`, `amount`, `split` and `risk_score`."""


def train_and_tune(
    payments: DataFrame,
    id_col: str,
    output_dir: str,
    boosting: Boosting = BOOSTING,
    split_config: SplitConfig = DEFAULT_SPLIT,
    costs: Costs = COSTS,
) -> TrainingRun:
    """Tune the fraud class weight and threshold to minimise cost, then publish the model and reports to `output_dir`."""
    spark = payments.sparkSession
    split_df = stratified_split(payments, id_col, split_config)
    search = search_class_weight(split_df, id_col, boosting, costs)
    validation_df = search.validation_scores.filter(
        col("candidate_no") == search.selected
    )
    curve = checkpoint(thresholds.cost_curve(validation_df, costs=costs))
    threshold_df = checkpoint(thresholds.operational_threshold(curve))
    model = replace(search.model, threshold=threshold_df.first().operational_threshold)

    with new_edition(spark, output_dir) as path:
        scored_df = model.score(split_df).select(
            id_col, "class", "amount", "split", "risk_score"
        )
        run_concurrently(
            spark,
            [
                lambda: model.write(spark, path),
                lambda: scored_df.write.parquet(f"{path}/scores"),
            ],
        )
        scores = spark.read.schema(scored_df.schema).parquet(f"{path}/scores")
        test_df = with_risk_columns(scores.filter("split = 'test'"), costs)
        flag = classifier_flag(model.threshold)
        matrix = metrics.confusion_matrix(test_df, flag)
        reports = {
            "split_summary": split_summary(scores),
            "weight_search": search.results,
            "validation_cost_curve": curve,
            "validation_sensitivity": thresholds.sensitivity(curve),
            "validation_threshold": threshold_df,
            "validation_score_statistics": distributions.score_statistics(
                validation_df
            ),
            "validation_score_histograms": distributions.score_histograms(
                validation_df
            ),
            "test_confusion_matrix": matrix,
            "test_classification_report": metrics.classification_report(matrix),
            "test_business_impact": metrics.business_impact(test_df, flag, costs=costs),
        }
        write_tables(spark, path, reports)
    return TrainingRun(model, split_df, scores)


def boosting_progress(
    split_df: DataFrame, id_col: str, boosting: Boosting = BOOSTING
) -> DataFrame:
    """Return the train and validation log loss after each boosting round, to help tune the number of trees."""
    spark = split_df.sparkSession
    train_df = split_df.filter("split = 'train'")
    validation_df = split_df.filter("split = 'validation'")
    training_set = TrainingSet.prepare(train_df, id_col)
    model = training_set.fit(boosting=boosting)
    n_validation, *losses = run_concurrently(
        spark,
        [
            validation_df.count,
            partial(model.log_losses, train_df),
            partial(model.log_losses, validation_df),
        ],
    )
    return create_local_df(
        spark,
        [
            (round_no, training_set.balance.n_rows, n_validation, *pair)
            for round_no, pair in enumerate(zip(*losses), 1)
        ],
        "round_no int, n_train bigint, n_validation bigint, train_log_loss double, validation_log_loss double",
    )


def rolling_backtest(
    payments: DataFrame, id_col: str, boosting: Boosting = BOOSTING
) -> DataFrame:
    """Simulate production by scoring each week's deliveries with a model trained on all earlier weeks.

    Weeks are numbered from the earliest `delivery_date`. A week is skipped if its training data lacks either class.
    """
    first_day = payments.agg(F.min(unix_date("delivery_date"))).first()[0]
    week_expr = floor((unix_date("delivery_date") - lit(first_day)) / 7).cast("int")
    labelled_df = labelled(payments).withColumn("week_no", week_expr)
    # Safe to collect: at most two rows per week.
    weeks = labelled_df.select("week_no", "class").distinct().collect()
    first_weeks = [
        min((row.week_no for row in weeks if row["class"] == label), default=None)
        for label in (0, 1)
    ]
    test_weeks = (
        []
        if None in first_weeks
        else sorted({row.week_no for row in weeks if row.week_no > max(first_weeks)})
    )

    def select_output(scored_df: DataFrame, n_train: int) -> DataFrame:
        return scored_df.select(
            id_col,
            "week_no",
            "class",
            lit(n_train).cast("bigint").alias("n_train"),
            "risk_score",
        )

    def score_week(week_no: int) -> DataFrame:
        day = col("delivery_date")
        start = date_from_unix_date(lit(first_day + 7 * week_no))
        training_set = TrainingSet.prepare(labelled_df.filter(day < start), id_col)
        scored_df = training_set.fit(boosting=boosting).score(
            labelled_df.filter(day.between(start, date_add(start, 6)))
        )
        return select_output(scored_df, training_set.balance.n_rows)

    empty_df = select_output(labelled_df.limit(0).withColumn("risk_score", lit(0.0)), 0)
    return reduce(
        DataFrame.union,
        run_concurrently(
            labelled_df.sparkSession, [partial(score_week, n) for n in test_weeks]
        ),
        empty_df,
    )


def weight_candidates(
    payments: DataFrame, split_config: SplitConfig = DEFAULT_SPLIT
) -> DataFrame:
    """Return the weights `search_class_weight` would try. They depend only on class counts, so the data is not split."""
    balance = ClassBalance.of(payments, split_config)
    class_stats = (balance.n_legit, balance.n_fraud, balance.ratio)
    return create_local_df(
        payments.sparkSession,
        [
            (candidate_no, *class_stats, weight)
            for candidate_no, weight in enumerate(balance.candidate_weights, 1)
        ],
        "candidate_no int, n_neg bigint, n_pos bigint, class_ratio double, pos_weight double",
    )
