"""Multivariate Isolation Forest trained on spending-pattern features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqstream.forest.training import (
    DEFAULT_PARAMS,
    Fit,
    ForestParams,
    calibrate,
    count_values,
    grow_forest,
    valid_amounts,
)
from dqstream.functions.times import hour_of_day
from dqstream.operators.skew import SaltedJoin
from dqstream.schemas import MESSAGE_KEY
from dqstream.sinks.scratch import materialize

PATTERN_FEATURES = ("amount", "hour_of_day", "customer_mean")


def pattern_features(silver_df: DataFrame) -> DataFrame:
    """Compute ``PATTERN_FEATURES`` for training rows with a non-null ``customer_id``."""
    valid_df = valid_amounts(silver_df).filter("customer_id IS NOT NULL")
    salted_join = SaltedJoin(MESSAGE_KEY)
    # Sampling hashes the features, so the mean must not depend on summation order. Decimal sums are
    # order-independent, so use one whenever it can represent every amount exactly.
    decimal_amount = "try_cast(amount AS decimal(38, 18))"
    exact_mean = f"if(every(double({decimal_amount}) <=> amount), double(try_sum({decimal_amount})) / count(*), NULL)"
    customer_means_df = valid_df.groupBy("customer_id").agg(
        F.expr(f"coalesce({exact_mean}, avg(amount)) AS customer_mean"),
        salted_join.used(),
    )
    return (
        salted_join.attach(valid_df, customer_means_df, ["customer_id"])
        .withColumn("hour_of_day", hour_of_day("msg_timestamp"))
        .select(*MESSAGE_KEY, *PATTERN_FEATURES)
    )


def fit_pattern_forest(
    silver_df: DataFrame, params: ForestParams = DEFAULT_PARAMS
) -> Fit:
    """Fit a forest on ``PATTERN_FEATURES``, then score and classify every training row."""
    features_df = materialize(pattern_features(silver_df))
    uncalibrated_forest = grow_forest(
        count_values(features_df, PATTERN_FEATURES), PATTERN_FEATURES, params
    )
    scored_df = materialize(uncalibrated_forest.score(features_df)).filter(
        "score IS NOT NULL"
    )
    weighted_df = scored_df.selectExpr("'' AS segment", "score", "1L AS n_rows")
    forest = calibrate(uncalibrated_forest, weighted_df, params.contamination)
    return Fit(forest, forest.apply_threshold(scored_df))
