"""Streaming sync that uploads conversions as trials and payments arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clickledger.jobs.digest import load_compacted_history
from clickledger.jobs.run import REFUNDS, SyncRun, SyncSetup
from clickledger.jobs.sync import run_stage
from clickledger.operators.backlog import Backlog
from clickledger.operators.events import (
    get_conversion_candidates,
    get_first_seen_events,
    filter_since,
    with_running_counts,
)
from clickledger.options import SyncOptions
from clickledger.sources.buckets import BucketSpec
from clickledger.sources.store import TableStore
from clickledger.streaming.job import StreamJob

SWEEP = "sweep"


class IncrementalSync(StreamJob):
    """A sync run that processes each micro-batch of new records as a separate stage.

    Records must arrive in `loaded_at` order, with no timestamp split across two batches.
    Events are then deduplicated: the first occurrence determines what is reported, and each event
    is considered for upload once. Events are checked against the ledger excluding this run's own
    appends, so neither batch boundaries nor restarts change the result.

    The cost of a batch does not depend on how many preceded it. Spark's keyed state tracks the
    events seen so far, and users and delivery states are bucketed by key once per run.
    """

    output_mode = "update"

    def __init__(
        self, setup: SyncSetup, options: SyncOptions, run_id: str | None = None
    ) -> None:
        self.run = SyncRun(setup, options, run_id)
        self.run.begin()
        super().__init__(self.run.folder)
        self._events = TableStore(self.folder / "events")
        self._lookups = TableStore(self.folder / "lookups")

    def plan(self, trials: DataFrame, payments: DataFrame) -> DataFrame:
        options = self.run.options
        candidates_df = get_conversion_candidates(trials, payments, options.renewals)
        return with_running_counts(filter_since(candidates_df, options.window_start))

    def store(self, batch_name: str, batch_df: DataFrame) -> None:
        """Deliver first-seen events. A replayed batch gets the same events and is not resent."""
        event_count = expr("count(*) AS events")
        events_df = self._events.publish(
            batch_name, get_first_seen_events(batch_df), metrics=[event_count]
        )
        if self._events.notes(batch_name)["events"]:
            with self.run.setup.ledger.held():
                self.run.deliver(batch_name, lambda: self._due_among(events_df))

    def _backlog_at_start(self) -> Backlog:
        setup = self.run.setup
        digest_folder = setup.digest or self.folder / "digest"
        history = load_compacted_history(
            setup.ledger, digest_folder, without=self.run.appends()
        )
        return Backlog(setup.tables, self.run.options, history)

    def _due_among(self, events_df: DataFrame) -> DataFrame:
        backlog = self._backlog_at_start()
        if "users" not in self._lookups:
            buckets = BucketSpec.for_session(self.folder.spark, "user_id")
            self._lookups.write(
                "users", buckets.dealt(backlog.users()), buckets=buckets
            )
        backlog = replace(backlog, clicked=self._lookups.read("users"))
        return backlog.narrowed_to(events_df).conversion_payloads()

    def _not_attempted(self) -> DataFrame:
        events_df = self._events.read(*self._events.names())
        backlog = replace(
            self._backlog_at_start(), offered=events_df, attempted=self.run.attempts()
        )
        return backlog.conversion_payloads()

    def finish(self) -> SyncRun:
        """Finish the run once the streams are drained: run a final sweep, then process refunds.

        The sweep delivers pending events that were not attempted, such as an event whose user got
        a click ID only after the event had arrived.
        """
        with self.run.setup.ledger.held():
            if self._events.names():
                with self.run.isolated(SWEEP):
                    self.run.deliver(SWEEP, self._not_attempted)
            run_stage(self.run, REFUNDS)
        return self.run
