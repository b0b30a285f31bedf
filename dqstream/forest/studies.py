"""Offline model evaluation: version comparison, threshold recalibration and backtesting."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dqstream.forest.model import Forest
from dqstream.forest.training import (
    DEFAULT_PARAMS,
    ForestParams,
    fit_forest,
    score_thresholds,
)
from dqstream.functions.quality import VALID, is_finite, status_counts
from dqstream.functions.times import utc_date
from dqstream.operators.ranges import RangeIndex
from dqstream.sinks.scratch import materialize


def summarize_fit(amounts: DataFrame) -> DataFrame:
    """Return each forest's training row count, anomaly count and min/max accepted amount."""
    return amounts.groupBy("segment", "threshold").agg(
        F.expr("sum(n_rows) AS training_rows"),
        F.expr("sum(if(is_anomaly, n_rows, 0)) AS anomalies"),
        F.expr("min(amount) FILTER (WHERE NOT is_anomaly) AS min_accepted"),
        F.expr("max(amount) FILTER (WHERE NOT is_anomaly) AS max_accepted"),
    )


def anomalous_ids(scored: DataFrame) -> DataFrame:
    """Return each batch's ids that have an anomalous message, with message counts and max score."""
    return (
        scored.filter("transaction_id IS NOT NULL")
        .groupBy("batch_id", "transaction_id")
        .agg(
            F.expr("count_if(is_anomaly) AS anomalous_messages"),
            F.expr("count(*) AS flagged_messages"),
            F.expr("max(score) AS max_score"),
        )
        .filter("anomalous_messages > 0")
    )


def score_histogram(df: DataFrame, versions: Forest) -> DataFrame:
    """Count amounts in bins where all scores are constant, then score each bin with each model.

    The input is scanned once regardless of the number of models, and the output size depends only
    on the models. Each bin is identified by its lower bound.
    """
    window = Window.orderBy("lo")
    ranges = (
        versions.steps.select("lo")
        .distinct()
        .withColumn("hi", F.lead("lo").over(window))
    )
    bins = ranges.withColumn("range_start", F.expr("coalesce(lo, double('-Infinity'))"))
    counts = (
        RangeIndex(materialize(bins))
        .attach(df, "amount")
        .groupBy(F.expr("range_start AS amount"))
        .agg(F.expr("count(*) AS n_rows"))
    )
    return materialize(
        versions.apply_threshold(versions.score_under_each(counts), ["model_id"])
    )


def recalibrate_thresholds(
    training: DataFrame,
    versions: Forest,
    contamination: float = DEFAULT_PARAMS.contamination,
) -> DataFrame:
    """Return each model's threshold for ``contamination``, with flagged counts before and after."""
    scored = score_histogram(training, versions)
    thresholds = score_thresholds(scored, "model_id", contamination)
    changes = (
        scored.join(thresholds, "model_id")
        .groupBy(
            "model_id", "training_rows", F.expr("score_threshold AS new_threshold")
        )
        .agg(
            F.expr("sum(if(is_anomaly, n_rows, 0)) AS flagged_before"),
            F.expr("sum(if(score > score_threshold, n_rows, 0)) AS flagged_after"),
        )
    )
    all_models = versions.models.select("model_id").join(changes, "model_id", "left")
    return all_models.fillna(0, ["training_rows", "flagged_before", "flagged_after"])


def compare_versions(df: DataFrame, versions: Forest) -> DataFrame:
    """Compare predictions and scores on ``df`` for every (older, newer) pair of models."""
    # Pad all models with a shared empty bin so every pair appears even when the input is empty.
    padded = score_histogram(df, versions).unionByName(
        versions.models.selectExpr("model_id", "0L AS n_rows"), allowMissingColumns=True
    )
    newest_first = Window.partitionBy("amount").orderBy(F.desc("model_id"))
    newer_predictions = F.collect_list(
        F.struct("model_id", "score", "is_anomaly")
    ).over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    conditions = {
        "flagged_both": "is_anomaly AND new.is_anomaly",
        "only_old": "is_anomaly AND NOT new.is_anomaly",
        "only_new": "NOT is_anomaly AND new.is_anomaly",
        "flagged_neither": "NOT is_anomaly AND NOT new.is_anomaly",
    }
    mean_abs_diff = "try_divide(sum(n_rows * abs(score - new.score)), sum(n_rows))"
    return (
        padded.withColumn("newer", newer_predictions)
        .withColumn("new", F.explode("newer"))
        .groupBy(
            F.expr("model_id AS old_model_id"), F.expr("new.model_id AS new_model_id")
        )
        .agg(
            *(
                F.expr(f"sum(if({cond}, n_rows, 0)) AS {name}")
                for name, cond in conditions.items()
            ),
            F.expr(f"{mean_abs_diff} AS mean_score_gap"),
        )
    )


def retrain_on_inliers(
    counts: DataFrame, max_rounds: int = 5, params: ForestParams = DEFAULT_PARAMS
) -> DataFrame:
    """Retrain repeatedly on inliers to simulate a model that filters its own training data.

    Returns each amount with the round that flagged it in ``removed_round``, and the score and
    threshold from the last round that included it.
    """
    results = []
    inliers = counts.selectExpr(
        "*", "double(NULL) AS score", "double(NULL) AS threshold"
    )
    for round_no in range(1, max_rounds + 1):
        if inliers.selectExpr("coalesce(sum(n_rows), 0)").first()[0] < 2:
            break
        fit = fit_forest(inliers.select(*counts.columns), params=params)
        scored = materialize(fit.assessed)
        results.append(
            scored.filter("is_anomaly").withColumn("removed_round", F.lit(round_no))
        )
        inliers = scored.filter("NOT is_anomaly")
    results.append(inliers.withColumn("removed_round", F.expr("int(NULL)")))
    columns = ["amount", "n_rows", "removed_round", "score", "threshold"]
    all_amounts = reduce(DataFrame.union, (df.select(*columns) for df in results))
    return all_amounts.filter("score IS NOT NULL")


def rolling_backtest(
    silver: DataFrame, lookback_days: int = 7, params: ForestParams = DEFAULT_PARAMS
) -> DataFrame:
    """Score each UTC day's amounts with a forest fitted on valid amounts from the preceding days.

    Each day is a segment, so all forests are trained in one pass.
    """
    daily_counts = materialize(
        silver.filter(is_finite("amount"))
        .groupBy(utc_date("msg_timestamp").alias("msg_date"), "amount")
        .agg(*status_counts(VALID))
    )
    test_set = daily_counts.selectExpr("*", "string(msg_date) AS segment")
    training_set = (
        daily_counts.filter("valid_records > 0")
        .withColumn("days_later", F.expr(f"explode(sequence(1, {lookback_days}))"))
        .groupBy(F.expr("string(date_add(msg_date, days_later)) AS segment"), "amount")
        .agg(F.expr("sum(valid_records) AS n_rows"))
        .join(test_set.select("segment").distinct(), "segment", "left_semi")
    )
    forest = fit_forest(materialize(training_set), params=params).forest
    return (
        forest.assess(test_set, ["segment"])
        .join(forest.models.select("segment", "training_rows"), "segment")
        .withColumnRenamed("total_records", "n_rows")
        .select(
            "msg_date",
            "amount",
            "n_rows",
            "training_rows",
            "score",
            "threshold",
            "is_anomaly",
        )
    )
