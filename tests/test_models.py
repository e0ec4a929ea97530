"""Check model examples against reference SQL and model accuracy on the holdout period."""

from bisect import bisect_left, bisect_right
from statistics import mean

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col, expr, when

from clickledger.models.classifier import backtest, score, traits, select_features
from clickledger.plans import scoring, scoring_sql
from tests.support import NOW, ago, assert_same_rows, column, connect_duckdb, rows

HOLDOUT_QUERIES = {
    scoring.delivery_failure_model: scoring_sql.HELD_OUT_DELIVERIES,
    scoring.refund_risk_model: scoring_sql.HELD_OUT_FIRST_PURCHASES,
    scoring.trial_conversion_model: scoring_sql.HELD_OUT_TRIALS,
}
MIN_AUC = {
    scoring.delivery_failure_model: 0.7,
    scoring.refund_risk_model: 0.62,
    scoring.trial_conversion_model: 0.58,
}


def area_under_roc(predictions):
    negative_scores = sorted(prob for label, prob in predictions if label == 0)
    concordant_counts = [
        (bisect_left(negative_scores, prob) + bisect_right(negative_scores, prob)) / 2
        for label, prob in predictions
        if label == 1
    ]
    return mean(concordant_counts) / len(negative_scores)


@pytest.mark.parametrize("plan", HOLDOUT_QUERIES)
def test_holdout_examples_have_expected_labels_and_valid_probabilities(
    spark, tables, plan
):
    scored_df = plan(spark, str(tables))
    expected = connect_duckdb(tables).sql(HOLDOUT_QUERIES[plan]).to_arrow_table()
    assert_same_rows(scored_df.drop("score"), expected)
    assert all(0 <= prob <= 1 for prob in column(scored_df, "score"))


@pytest.mark.parametrize("plan", HOLDOUT_QUERIES)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_scores_meet_min_auc_and_match_base_rate(spark, data_dir, scale, plan):
    predictions = rows(plan(spark, str(data_dir / scale)), "label", "score")
    assert area_under_roc(predictions) >= MIN_AUC[plan]
    labels, probabilities = zip(*predictions, strict=True)
    assert mean(probabilities) == pytest.approx(mean(labels), abs=0.05)


def examples(spark, holdout_label):
    is_training = col("id") < 200
    return spark.range(300).select(
        "id",
        when(is_training, ago(1)).otherwise(NOW).alias("example_at"),
        when(is_training, col("id") % 2)
        .otherwise(holdout_label)
        .cast("int")
        .alias("label"),
        traits(parity="id % 2", unknown="NULL"),
    )


def test_holdout_labels_do_not_leak_into_training(spark, folder):
    all_zero_df = backtest(examples(spark, 0), folder / "zero", NOW).select(
        "id", "score"
    )
    all_one_df = backtest(examples(spark, 1), folder / "one", NOW).select("id", "score")
    assert_same_rows(all_zero_df, all_one_df)


def test_saved_model_scores_unlabeled_examples(spark, folder):
    backtest(examples(spark, 0), folder / "model", NOW)
    model = LogisticRegressionModel.load((folder / "model").path)
    predictions = rows(score(model, examples(spark, 0).drop("label")), "id", "score")
    assert all(abs(prob - example_id % 2) < 0.2 for example_id, prob in predictions)


def test_selects_only_features_that_generalize_within_training_period(spark):
    is_early = col("id") < 500
    train_df = spark.range(1000).select(
        when(is_early, ago(9)).otherwise(ago(1)).alias("example_at"),
        expr("int(id % 2) AS label"),
        traits(steady="id % 2", turning=(col("id") % 2 == 0) == is_early),
    )
    assert select_features(train_df) == ["steady"]


def test_model_is_saved_to_configured_folder(spark, data_dir, tmp_path):
    scoring.delivery_failure_model(
        spark, str(data_dir / "sf0.001"), store=str(tmp_path)
    )
    (model_path,) = tmp_path.glob("delivery_failure-*")
    assert LogisticRegressionModel.load(str(model_path)).coefficients.numNonzeros() > 0
