"""Model backtests: train on historical data, save the model, and score a later holdout period.

If `store` is given, each model is saved in a new subfolder of it, prefixed with the model name.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickledger.models import examples
from clickledger.models.classifier import backtest
from clickledger.operators.clicks import resolve_users
from clickledger.operators.events import deduplicate_events, get_purchase_candidates
from clickledger.options import SyncOptions
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    Tables,
    open_backlog,
    open_tables,
    get_output_folder,
)
from clickledger.sources.commits import new_token
from clickledger.sources.folders import Folder
from clickledger.sources.warehouse import Warehouse

# Holdout window length for the user-level models. It covers the latest period with mature labels.
HELD_OUT = timedelta(days=33)


def _load_users(warehouse: Warehouse) -> DataFrame:
    return resolve_users(warehouse.user_profiles, warehouse.attribution, personal=True)


def _new_model_folder(spark: SparkSession, store: str | None, name: str) -> Folder:
    return get_output_folder(spark, store) / new_token(name)


def _backtest_mature_labels(
    labelled: DataFrame, folder: Folder, options: SyncOptions
) -> DataFrame:
    holdout_end = options.run_time - examples.OUTCOME_PERIOD
    return backtest(labelled, folder, holdout_end - HELD_OUT, holdout_end)


def delivery_failure_model(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability that a platform never accepts a conversion.

    The model is trained on data from before the lookback window.
    """
    labelled = examples.build_delivery_examples(
        open_tables(spark, tables).ledger, options.failure_cap
    )
    folder = _new_model_folder(spark, store, "delivery_failure")
    scored = backtest(labelled, folder, options.window_start)
    return scored.select("event_id", "event_type", "platform", "label", "score")


def refund_risk_model(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability that a user's first purchase is refunded within two weeks."""
    warehouse = open_tables(spark, tables)
    purchases = deduplicate_events(
        get_purchase_candidates(warehouse.payments, options.renewals)
    )
    labelled = examples.build_first_purchase_examples(
        purchases, warehouse.payments, _load_users(warehouse)
    )
    scored = _backtest_mature_labels(
        labelled, _new_model_folder(spark, store, "refund_risk"), options
    )
    return scored.select("user_id", "event_id", "label", "score")


def trial_conversion_model(
    spark: SparkSession,
    tables: Tables,
    options: SyncOptions = SNAPSHOT_OPTIONS,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability that a user subscribes within two weeks of starting their first trial."""
    backlog = open_backlog(spark, tables, options)
    labelled = examples.build_trial_examples(
        backlog.all_events(), _load_users(backlog.tables)
    )
    scored = _backtest_mature_labels(
        labelled, _new_model_folder(spark, store, "trial_conversion"), options
    )
    return scored.selectExpr(
        "user_id", "example_at AS trial_started_at", "label", "score"
    )
