"""Streaming jobs that monitor the ledger.

They use no watermark, so late-arriving attempts are always counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickledger.functions.utc import utc_date
from clickledger.jobs.digest import originals_table
from clickledger.operators.history import DELIVERY_KEY, possible_originals
from clickledger.operators.totals import aggregate_totals
from clickledger.reports.failures import failed_attempts, failure_counts
from clickledger.sources.folders import Folder
from clickledger.sources.store import TableStore
from clickledger.streaming.job import STATE_PARTITIONS, StreamJob


class StatusCounts(StreamJob):
    """Maintains a report of attempt count and total value by day, status, platform and event type.

    The state is the report itself, so it grows with the number of days, not with data volume.
    """

    output_mode = "complete"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._tables = TableStore(folder / "tables")

    def settings(self) -> dict[str, str]:
        """Use few partitions for this small state, as each one writes a file per micro-batch."""
        return {STATE_PARTITIONS: "4"}

    def plan(self, ledger: DataFrame) -> DataFrame:
        return aggregate_totals(
            ledger.filter("sent_at IS NOT NULL"),
            [
                utc_date("sent_at").alias("sent_date"),
                "status",
                "platform",
                "event_type",
            ],
            attempts="count(*)",
            total_value="sum(zeroifnull(conversion_value))",
        )

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        self._tables.write("report", batch_df)

    def read(self) -> DataFrame:
        """Read the report as of the latest micro-batch."""
        return self._tables.read("report")


class RetryCapAlerts(StreamJob):
    """Emits one alert per delivery, in the micro-batch where its failure count reaches the cap."""

    output_mode = "update"

    def __init__(self, folder: Folder, cap: int) -> None:
        super().__init__(folder)
        self._alerts = TableStore(folder / "alerts")
        self._cap = cap

    def plan(self, ledger: DataFrame) -> DataFrame:
        """Union the updated failure counts at or above the cap with the batch's new failures."""
        at_cap_df = failure_counts(ledger).filter(col("failures") >= self._cap)
        new_failures_df = failed_attempts(ledger).selectExpr(
            *DELIVERY_KEY, "1 AS new_failure"
        )
        return at_cap_df.unionByName(new_failures_df, allowMissingColumns=True)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        """Alert on deliveries that crossed the cap in this batch, without reading earlier alerts.

        A replayed batch overwrites its own output instead of being skipped, because Spark commits
        the aggregation state only when the batch is computed.
        """
        deliveries_df = aggregate_totals(
            batch_df, DELIVERY_KEY, failures_before="max(failures) - count(new_failure)"
        )
        alerts_df = deliveries_df.filter(col("failures_before") < self._cap)
        self._alerts.write(batch_name, alerts_df.select(*DELIVERY_KEY))

    def read(self) -> DataFrame:
        """Read all alerts emitted so far."""
        return self._alerts.read(*self._alerts.names())


class LatestSentConversions(StreamJob):
    """Tracks each user's latest sent conversion per platform, so refunds need not scan history."""

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self._table = originals_table(folder / "originals")

    def plan(self, ledger: DataFrame) -> DataFrame:
        return possible_originals(ledger)

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        self._table.upsert(batch_name, batch_df)

    def read(self) -> DataFrame:
        """Read the table as of the latest micro-batch."""
        return self._table.read()
