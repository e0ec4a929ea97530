"""Logistic regression over categorical features, shared by all models.

An *example* has a `label`, an `example_at` timestamp, and a `traits` struct of string features.
"""

import logging
import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    unix_seconds,
)

from clickledger.operators.totals import aggregate_totals
from clickledger.sources.folders import Folder, scratch_folder
from clickledger.sources.store import TableStore, materialize

log = logging.getLogger(__name__)

# Number of feature hash buckets. Hashing avoids collecting or storing a vocabulary.
FEATURE_SLOTS = 2**14

# L2 penalty, in examples: a feature value needs about this many to get a meaningful weight.
PRIOR_STRENGTH = 4.0

# Pseudo-count that smooths a feature value's label rate towards the overall rate.
RATE_SMOOTHING = 50

# Every iteration is a Spark job, so stop the solver once the loss plateaus and give each task
# enough rows to justify its overhead.
SOLVER_TOLERANCE = 1e-5
MAX_ITERATIONS = 500
ROWS_PER_TASK = 200_000


def traits(**expressions: Column | str) -> Column:
    """Build the `traits` feature struct from columns or SQL. Nulls become their own category."""
    columns = {k: expr(v) if isinstance(v, str) else v for k, v in expressions.items()}
    fields = [
        coalesce(v.cast("string"), lit("none")).alias(k) for k, v in columns.items()
    ]
    return struct(*fields).alias("traits")


def _with_features(examples: DataFrame) -> DataFrame:
    names = examples.schema["traits"].dataType.fieldNames()
    flattened = examples.selectExpr(
        "*", *(f"traits.{name} AS trait_{name}" for name in names)
    )
    hasher = FeatureHasher(
        numFeatures=FEATURE_SLOTS,
        inputCols=[f"trait_{name}" for name in names],
        outputCol="features",
    )
    return hasher.transform(flattened)


def select_features(examples: DataFrame) -> list[str]:
    """Select features using two-fold cross-validation, split at the midpoint of the time range.

    Each fold predicts the other from its own label rates per feature value. A feature is kept if
    that gives a higher likelihood than the fold's overall rate.
    """
    epoch_seconds = unix_seconds("example_at")
    midpoint = examples.select(
        (F.min(epoch_seconds) + F.max(epoch_seconds)) / 2
    ).scalar()
    flattened = examples.select(
        (epoch_seconds > midpoint).alias("is_late"), "label", "traits.*"
    )
    unpivoted = flattened.unpivot(["is_late", "label"], None, "trait", "value")
    counts = aggregate_totals(
        unpivoted, ["trait", "value", "is_late"], n="count(*)", ones="sum(label)"
    )
    fold_rates = aggregate_totals(
        counts, ["trait", "is_late"], overall="(sum(ones) + 1) / (sum(n) + 2)"
    )

    def sum_other_fold(name: str) -> str:
        return f"(sum({name}) OVER (PARTITION BY trait, value) - {name})"

    other_fold_rates = broadcast(fold_rates.withColumn("is_late", ~col("is_late")))
    predictions = counts.join(other_fold_rates, ["trait", "is_late"]).selectExpr(
        "*",
        f"({sum_other_fold('ones')} + {RATE_SMOOTHING} * overall)"
        f" / ({sum_other_fold('n')} + {RATE_SMOOTHING}) AS rate",
    )
    gain = (
        "sum(ones * ln(rate / overall) + (n - ones) * ln((1 - rate) / (1 - overall)))"
    )
    rejected = (
        aggregate_totals(predictions, ["trait"], gain=gain)
        .filter("gain <= 0")
        .collect()
    )
    names = examples.schema["traits"].dataType.fieldNames()
    return [name for name in names if name not in {row.trait for row in rejected}]


def fit(examples: DataFrame, model_folder: Folder) -> LogisticRegressionModel:
    """Fit a model to labelled examples, save it to a new folder, and return the reloaded model.

    Examples are first aggregated by features and label. The solver iterates over the materialized
    counts, which grow far more slowly than the data. One featureless example per label is added,
    so that single-class or empty training data still produces a model.
    """
    spark = examples.sparkSession
    counts = examples.groupBy("traits", "label").agg(expr("count(*) AS weight"))
    prior = spark.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "1L AS weight"
    )
    store = TableStore(scratch_folder(spark, "training"))
    training = store.publish(
        "counts",
        counts.unionByName(prior, allowMissingColumns=True),
        metrics=[expr("count(*) AS rows"), expr("sum(weight) AS examples")],
    )
    stats = store.notes("counts")
    regression = LogisticRegression(
        weightCol="weight",
        regParam=PRIOR_STRENGTH / stats["examples"],
        standardization=False,
        tol=SOLVER_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    num_partitions = math.ceil(stats["rows"] / ROWS_PER_TASK)
    model = regression.fit(_with_features(training.coalesce(num_partitions)))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(f"the model did not converge in {MAX_ITERATIONS} iterations")
    model.save(model_folder.path)
    log.info("Stored a model in %s", model_folder.path)
    return LogisticRegressionModel.load(model_folder.path)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability of label 1."""
    predictions = model.transform(_with_features(examples))
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(*examples.columns, probability.alias("score"))


def backtest(
    examples: DataFrame,
    model_folder: Folder,
    split_time: datetime,
    end_time: datetime | None = None,
) -> DataFrame:
    """Train on examples before `split_time`, save the model, and score the remaining examples.

    Feature selection also uses only the training period; unselected features get no weight.
    Scoring uses the reloaded model, so the result reflects how the saved artifact would perform
    in production.
    """
    if end_time is not None:
        examples = examples.filter(col("example_at") < lit(end_time))
    examples = materialize(examples, "examples")
    is_train = col("example_at") < lit(split_time)
    training = examples.filter(is_train)
    if features := select_features(training):
        training = training.withColumn(
            "traits", struct(*(f"traits.{name}" for name in features))
        )
    return score(fit(training, model_folder), examples.filter(~is_train))
