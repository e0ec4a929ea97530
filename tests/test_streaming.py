"""Check that streaming results are independent of batch boundaries, arrival order and restarts."""

from dataclasses import replace
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import floor, lit, rand

from clickledger import Ledger, SyncSetup
from clickledger.delivery.stand_in import FakeSender
from clickledger.plans import streams_sql
from clickledger.plans.snapshot import (
    SNAPSHOT_OPTIONS,
    open_tables,
    create_simulated_setup,
)
from clickledger.streaming.feeds import increment_number, read_landing, replay
from clickledger.streaming.monitors import (
    LatestSentConversions,
    RetryCapAlerts,
    StatusCounts,
)
from clickledger.streaming.outcomes import UploadOutcomes
from clickledger.streaming.sync import IncrementalSync
from clickledger.vocabulary import GOOGLE, KINDS, PLATFORMS
from tests.messy import generate_messy_tables
from tests.senders import RecordingSender
from tests.support import (
    OPTIONS,
    ago,
    make_arrow_table,
    assert_same_rows,
    make_attempt,
    column,
    connect_duckdb,
    make_df,
    profile,
    rows,
    trial,
    warehouse,
    write_tables,
)


@pytest.fixture(scope="module")
def messy(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("streams"), generate_messy_tables(seed=5)
    )


def fail_after_each_sink_write(job):
    """Make a job fail once per micro-batch, between the sink write and the checkpoint commit."""
    store = job.store
    drain = job.drain
    failed_batches = set()

    def store_then_fail(batch_name, batch_df):
        store(batch_name, batch_df)
        if batch_name not in failed_batches:
            failed_batches.add(batch_name)
            raise ConnectionError("stopped")

    def drain_with_restart(*streams):
        with pytest.raises(StreamingQueryException, match="stopped"):
            drain(*streams)
        drain(*streams)

    job.store, job.drain = store_then_fail, drain_with_restart
    return job


@pytest.mark.parametrize(
    ("make_job", "inputs", "sql"),
    [
        (StatusCounts, ["ledger"], streams_sql.STREAM_STATUS_COUNTS),
        (
            lambda folder: RetryCapAlerts(folder, 3),
            ["ledger"],
            streams_sql.STREAM_RETRY_CAP_ALERTS,
        ),
        (LatestSentConversions, ["ledger"], streams_sql.STREAM_LATEST_ORIGINALS),
        (
            UploadOutcomes,
            ["upload_items", "upload_responses"],
            streams_sql.STREAM_UPLOAD_OUTCOMES,
        ),
    ],
    ids=["status counts", "alerts", "originals", "outcomes"],
)
def test_out_of_order_data_and_replayed_batches_do_not_change_results(
    spark, folder, messy, make_job, inputs, sql
):
    job = fail_after_each_sink_write(make_job(folder))
    tables = open_tables(spark, str(messy))
    random_batch_number = floor(rand(seed=1) * 4)
    replay(job, {name: (tables.table(name), random_batch_number) for name in inputs})
    expected = connect_duckdb(messy).sql(sql).to_arrow_table()
    assert_same_rows(job.read().select(expected.column_names), expected)


def test_replayed_sync_batch_reuses_stored_responses(spark, tmp_path, messy):
    sender = RecordingSender(tmp_path / "calls")
    setup = replace(create_simulated_setup(spark, str(messy)), sender=sender)
    job = fail_after_each_sink_write(IncrementalSync(setup, SNAPSHOT_OPTIONS))
    batch_number = increment_number("loaded_at", [ago(31), ago(11), ago(2)])
    replay(
        job,
        {
            name: (setup.tables.table(name), batch_number)
            for name in ("trials", "payments")
        },
    )
    attempts_df = job.finish().attempts()
    expected = connect_duckdb(messy).sql(streams_sql.INCREMENTAL_SYNC).to_arrow_table()
    assert_same_rows(attempts_df, expected)
    sent_items = [
        item for route in product(PLATFORMS, KINDS) for item in sender.items(*route)
    ]
    assert len(sent_items) == attempts_df.count()


def test_finish_sends_event_with_late_arriving_click_id(spark, folder):
    tables = warehouse(
        spark,
        trials=[trial("known"), trial("late", "new")],
        user_profiles=[profile(msclkid=None)],
    )
    setup = SyncSetup(tables, Ledger(folder / "ledger"), folder / "runs", FakeSender())
    job = IncrementalSync(setup, OPTIONS)
    replay(
        job, {"trials": (tables.trials, lit(0)), "payments": (tables.payments, lit(0))}
    )
    assert column(job.run.attempts(), "event_id") == ["known"]

    profiles_df = make_df(
        spark, "user_profiles", [profile(user, msclkid=None) for user in ("u", "new")]
    )
    updated_setup = replace(setup, tables=tables.replace(user_profiles=profiles_df))
    run = IncrementalSync(updated_setup, OPTIONS).finish()
    assert column(run.attempts(), "event_id") == ["known", "late"]


def test_alert_is_emitted_once_in_batch_that_reaches_retry_cap(spark, folder, tmp_path):
    (tmp_path / "landing").mkdir()
    job = RetryCapAlerts(folder / "job", cap=3)
    snapshots = []
    query = job.start(read_landing(folder / "landing", "ledger"))
    for batch_id, statuses in enumerate(
        [["failed", "sent"], ["failed"], ["failed"], ["failed"]]
    ):
        staged_file = tmp_path / f"{batch_id}.parquet"
        attempts = [make_attempt("e", status) for status in statuses]
        pq.write_table(make_arrow_table("ledger", attempts), staged_file)
        staged_file.rename(tmp_path / "landing" / staged_file.name)
        query.processAllAvailable()
        snapshots.append(rows(job.read()))
    query.stop()
    alert = ("e", GOOGLE, "document")
    assert snapshots == [[], [], [alert], [alert]]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
