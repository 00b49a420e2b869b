"""Predict, at placement time, the probability that an order is cancelled or returned.

A logistic regression models the order's attributes. Customer id has too high a cardinality to be a feature,
so each customer gets a log-odds offset instead, estimated from their orders' residuals and shrunk towards zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, log1p, when, zeroifnull

from orderlake.functions import money
from orderlake.operators.history import BY_ORDER, is_lost, latest_event_keys, placements
from orderlake.operators.joins import join_groups
from orderlake.sources.scratch import checkpoint_to_table
from orderlake.sources.tables import Table

_FEATURES = ("category", "channel", "currency", "country", "log_quantity", "log_price")
_HASHED_FEATURES = 2**13
# Precision of the prior on a customer's offset, equivalent to about twenty of their orders.
_OFFSET_PRECISION = 3.0


def labelled_placements(events: DataFrame) -> DataFrame:
    """Return each order's placement, labelled ``lost`` if its latest status is cancelled or returned."""
    labels = latest_event_keys(events).select(*BY_ORDER, is_lost().alias("lost"))
    return placements(events).join(labels, BY_ORDER)


@dataclass(frozen=True)
class LossModel:
    regression: LogisticRegressionModel
    customer_offsets: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> LossModel:
        """Train on labelled placements. The input is read twice, so it is best materialised first.

        Identical examples are aggregated into weighted rows, so the cost per iteration does not grow with the history.
        """
        examples = _with_numeric_features(orders).select(
            "customer_id", *_FEATURES, col("lost").cast("double")
        )
        # Laplace smoothing: one featureless example per class keeps the fit well defined for any training set.
        prior = orders.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double").alias("lost")
        )
        weighted_examples = (
            examples.unionByName(prior, allowMissingColumns=True)
            .groupBy(*_FEATURES, "lost")
            .count()
        )
        estimator = LogisticRegression(
            labelCol="lost", weightCol="count", regParam=0.003, tol=1e-4
        )
        regression = estimator.fit(
            _hash_features(checkpoint_to_table(weighted_examples))
        )

        probability = _sigmoid(col("log_odds"))
        offset = F.sum(col("lost") - probability) / (
            F.sum(probability * (1 - probability)) + _OFFSET_PRECISION
        )
        return cls(
            regression,
            _with_log_odds(regression, examples)
            .groupBy("customer_id")
            .agg(offset.alias("offset")),
        )

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``loss_score`` to placements. Feature values and customers unseen in training do not affect the score."""
        predictions = _with_log_odds(self.regression, _with_numeric_features(orders))
        joined = join_groups(
            predictions, self.customer_offsets, ["customer_id"], "left"
        )
        return joined.select(
            *orders.columns,
            _sigmoid(col("log_odds") + zeroifnull("offset")).alias("loss_score"),
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        self.regression.save(f"{folder}/regression")
        Table(
            self.customer_offsets.sparkSession, f"{folder}/customer_offsets"
        ).overwrite(self.customer_offsets)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LossModel:
        regression = LogisticRegressionModel.load(f"{folder}/regression")
        return cls(regression, Table(spark, f"{folder}/customer_offsets").read())


def _with_numeric_features(orders: DataFrame) -> DataFrame:
    """Add log-scaled quantity and price, rounded to steps of about 10%."""
    log_price = when(money.is_finite("unit_price"), F.round(log1p("unit_price"), 1))
    return orders.withColumns(
        {"log_quantity": F.round(log("quantity"), 1), "log_price": log_price}
    )


def _hash_features(examples: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    return hasher.transform(examples)


def _with_log_odds(
    regression: LogisticRegressionModel, examples: DataFrame
) -> DataFrame:
    return regression.transform(_hash_features(examples)).withColumn(
        "log_odds", vector_to_array("rawPrediction")[1]
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
