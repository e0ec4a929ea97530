"""Derive delivery states and original conversions from past attempts, for use in the next run."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from clickledger.functions.families import event_family
from clickledger.operators.keyed import get_max_row_per_key
from clickledger.vocabulary import CONVERSION_TYPES, REFUND

DELIVERY_KEY = ("event_id", "platform", "family")
IS_SENT_CONVERSION = "status = 'sent' AND event_type != 'refund'"
IS_SUCCESS = "status IN ('sent', 'retracted')"

_ORIGINAL_ORDER_COLUMNS = (
    "conversion_time",
    "event_id",
    "sent_at",
    "click_id",
    "conversion_action",
)


def to_delivery_states(ledger: DataFrame) -> DataFrame:
    """Map each ledger row to a single-attempt delivery state."""
    return ledger.select("*", event_family()).selectExpr(
        *DELIVERY_KEY,
        "1L AS attempts",
        "if(status = 'failed', 1L, 0L) AS failures",
        "status = 'sent' AS has_sent",
        "status = 'retracted' AS has_retracted",
        "sent_at AS last_attempt_at",
    )


def deciding_states(ledger: DataFrame) -> DataFrame:
    """Return the states that can close a delivery: successes, and failures of known event types."""
    known_types = ", ".join(map(repr, (*CONVERSION_TYPES, REFUND)))
    return to_delivery_states(
        ledger.filter(
            f"{IS_SUCCESS} OR (status = 'failed' AND event_type IN ({known_types}))"
        )
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Aggregate to one state per delivery. The aggregation is commutative and associative."""
    return states.groupBy(*DELIVERY_KEY).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        bool_or("has_sent").alias("has_sent"),
        bool_or("has_retracted").alias("has_retracted"),
        F.max("last_attempt_at").alias("last_attempt_at"),
    )


# SQL expression that merges two aggregated states of the same delivery, `old` and `new`.
MERGED_STATE = """struct(
    old.attempts + new.attempts AS attempts,
    old.failures + new.failures AS failures,
    old.has_sent OR new.has_sent AS has_sent,
    old.has_retracted OR new.has_retracted AS has_retracted,
    greatest(old.last_attempt_at, new.last_attempt_at) AS last_attempt_at)"""


def possible_originals(ledger: DataFrame) -> DataFrame:
    """Return the conversions a refund could retract: those sent with a non-null user ID."""
    sent_conversions = ledger.filter(f"{IS_SENT_CONVERSION} AND user_id IS NOT NULL")
    return sent_conversions.select("user_id", "platform", *_ORIGINAL_ORDER_COLUMNS)


def latest_originals(originals: DataFrame) -> DataFrame:
    """Keep the latest `possible_originals` row per user and platform. Can run incrementally."""
    return get_max_row_per_key(
        originals, ["user_id", "platform"], _ORIGINAL_ORDER_COLUMNS
    )


def get_confirmed_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the distinct event ID and platform pairs that have a successful attempt."""
    return ledger.filter(IS_SUCCESS).select("event_id", "platform").distinct()


@dataclass(frozen=True)
class DeliveryHistory:
    """Two lazily built views of past attempts, used to determine which deliveries are due.

    Both may contain duplicate keys, so they can be read from the ledger itself, from compacted
    tables maintained alongside it, or from a mix of the two.

    Attributes:
        states: Returns rows with the schema of `to_delivery_states`.
        originals: Returns rows with the schema of `possible_originals`, covering at least the
            users in the given DataFrame.
    """

    states: Callable[[], DataFrame]
    originals: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, ledger: DataFrame) -> Self:
        """Create a history that reads directly from the ledger."""
        return cls(
            lambda: deciding_states(ledger), lambda _: possible_originals(ledger)
        )
