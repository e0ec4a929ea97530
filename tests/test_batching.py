"""Tests that batches respect size limits and requests contain each payload once, in order."""

import json
import math
import os
import time
from collections import defaultdict

import pytest
from py4j.protocol import Py4JJavaError

from clickledger.delivery.outbox import SHARDS_PER_WAVE_TASK, Outbox
from clickledger.delivery.sender import send_requests
from clickledger.delivery.stand_in import FakeSender
from clickledger.operators import batching
from clickledger.operators.backlog import Backlog
from clickledger.plans import extraction_sql, messages, messages_sql
from clickledger.session import session_settings
from clickledger.vocabulary import BATCH_LIMITS, GOOGLE, MICROSOFT
from tests.messy import generate_messy_tables
from tests.senders import CrashOnceSender, RecordingSender
from tests.support import (
    OPTIONS,
    column,
    connect_duckdb,
    profile,
    rows,
    trial,
    warehouse,
)

SMALL_LIMITS = {GOOGLE: 3, MICROSOFT: 2}


def check_batches(assigned_df, limits):
    batches = defaultdict(list)
    sizes_by_platform_kind = defaultdict(list)
    for batch_id, platform, kind, idx in rows(
        assigned_df, "batch_id", "platform", "kind", "idx"
    ):
        batches[batch_id].append((platform, kind, idx))
    for batch_items in batches.values():
        platform, kind, _ = batch_items[0]
        assert sorted(batch_items) == [
            (platform, kind, idx) for idx in range(len(batch_items))
        ]
        assert len(batch_items) <= limits[platform]
        sizes_by_platform_kind[platform, kind].append(len(batch_items))
    for (platform, _), sizes in sizes_by_platform_kind.items():
        min_batches = math.ceil(sum(sizes) / limits[platform])
        assert len(sizes) <= min_batches + math.ceil(
            min_batches / batching.BATCHES_PER_SHARD
        )


@pytest.fixture(scope="module")
def items(spark):
    backlog = Backlog(warehouse(spark, **generate_messy_tables(seed=2)), OPTIONS)
    return (
        backlog.conversion_payloads().union(backlog.retraction_payloads()).checkpoint()
    )


def test_assigns_each_due_item_to_exactly_one_batch(spark, tables):
    assigned_df = messages.assign_batches(spark, str(tables))
    due_items = connect_duckdb(tables).sql(extraction_sql.DUE_ITEMS).to_arrow_table()
    key_columns = ["event_id", "event_type", "platform", "kind"]
    assert rows(assigned_df, *key_columns) == rows(due_items, *key_columns)
    check_batches(assigned_df, BATCH_LIMITS)


def test_multi_shard_batch_assignment_is_independent_of_partitioning(spark, items):
    counts = items.select(*batching.count_by_platform_kind()).first().asDict()
    assigned_df = batching.assign_batches(items, counts, SMALL_LIMITS)
    assert len(set(column(assigned_df, "shard"))) > len(batching.LIST_FIELDS)
    check_batches(assigned_df, SMALL_LIMITS)
    expected = rows(assigned_df)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        reordered_df = items.repartition(5).sortWithinPartitions("click_id")
        assert (
            rows(batching.assign_batches(reordered_df, counts, SMALL_LIMITS))
            == expected
        )


def test_one_item_over_the_limit_starts_a_new_request(spark, folder):
    trials = [trial(f"t{n}") for n in range(2001)]
    tables = warehouse(spark, trials=trials, user_profiles=[profile()])
    outbox = Outbox(folder)
    outbox.fill(Backlog(tables, OPTIONS).conversion_payloads(), "42")
    assert rows(outbox.requests().selectExpr("platform", "size(items)")) == [
        (GOOGLE, 1),
        (GOOGLE, 2000),
        (MICROSOFT, 1),
        (MICROSOFT, 1000),
        (MICROSOFT, 1000),
    ]


def test_items_round_trip_through_request_bodies_and_stored_positions(folder, items):
    outbox = Outbox(folder)
    outbox.fill(items, "42", limits=SMALL_LIMITS)
    unpacked = []
    for _, kind, body, events, platform in rows(outbox.requests()):
        payloads = json.loads(body)[batching.LIST_FIELDS[platform, kind]]
        for event, payload in zip(events, payloads, strict=True):
            unpacked.append((event["event_id"], event["event_type"], platform, payload))
    sendable = rows(
        items.filter("NOT held_back"), "event_id", "event_type", "platform", "payload"
    )
    assert sorted(unpacked) == sorted(
        (*key, json.loads(payload)) for *key, payload in sendable
    )
    assert outbox.held_back_count() == items.filter("held_back").count() > 0


def test_request_body_item_counts_match_payload_counts(spark, tables):
    payload_queries = {
        (GOOGLE, "conversion"): messages_sql.GOOGLE_CONVERSION_PAYLOADS,
        (GOOGLE, "retraction"): messages_sql.GOOGLE_RETRACTION_PAYLOADS,
        (MICROSOFT, "conversion"): messages_sql.MICROSOFT_CONVERSION_PAYLOADS,
        (MICROSOFT, "retraction"): messages_sql.MICROSOFT_RETRACTION_PAYLOADS,
    }
    expected = []
    for (platform, kind), sql in payload_queries.items():
        count = connect_duckdb(tables).sql(sql).to_arrow_table().num_rows
        limit = BATCH_LIMITS[platform]
        expected.append(
            (platform, kind, count, math.ceil(count / limit), min(count, limit))
        )
    assert rows(messages.request_batches(spark, str(tables))) == expected


def test_fill_overwrites_outbox_until_a_response_is_recorded(folder, tmp_path, items):
    outbox = Outbox(folder / "outbox")
    outbox.fill(items, "42")
    outbox.fill(items.limit(0), "42")
    assert outbox.is_filled() and outbox.requests().isEmpty()
    outbox.fill(items.filter("kind = 'retraction'"), "42")
    assert column(outbox.requests(), "kind") == ["retraction"] * 2
    outbox.send(RecordingSender(tmp_path / "calls"))
    with pytest.raises(RuntimeError, match="answered"):
        outbox.fill(items, "42")


def test_resumed_send_skips_requests_from_completed_tasks(folder, tmp_path, items):
    outbox = Outbox(folder / "outbox")
    sender = RecordingSender(tmp_path / "calls")
    outbox.fill(items, "42", limits=SMALL_LIMITS)
    batch_ids = set(column(outbox.requests(), "batch_id"))
    failing_batch_id = min(batch_ids)
    replies_dir = tmp_path / "outbox" / "replies"

    def crash_after_other_task_commits(request):
        if request.batch_id == failing_batch_id:
            deadline = time.monotonic() + 30
            while (
                not any(replies_dir.glob("*/*.parquet")) and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            os._exit(1)
        return FakeSender()(request)

    with pytest.raises(Py4JJavaError):
        outbox.send(crash_after_other_task_commits, tasks=2)
    completed_ids = set(column(outbox.outcomes(), "batch_id"))
    assert completed_ids and failing_batch_id not in completed_ids

    outbox.send(sender)
    assert [call.batch_id for call in sender.requests()] == sorted(
        batch_ids - completed_ids
    )
    assert outbox.outcomes().count() == outbox.size()


def test_duplicate_responses_produce_one_outcome_per_item(folder, tmp_path, items):
    outbox = Outbox(folder)
    outbox.fill(items, "42")
    outbox.send(FakeSender())
    expected = rows(outbox.outcomes())
    duplicate_responses_df = send_requests(
        outbox.requests(), FakeSender(down=(GOOGLE,))
    )
    duplicate_responses_df.write.parquet(str(tmp_path / "replies" / "straggler"))
    assert rows(outbox.outcomes()) == expected


def test_late_crash_of_single_task_resends_only_last_wave(spark, folder, tmp_path):
    trials = [trial(f"t{n}") for n in range(100)]
    tables = warehouse(spark, trials=trials, user_profiles=[profile()])
    outbox = Outbox(folder / "outbox")
    sender = RecordingSender(tmp_path / "calls")
    outbox.fill(
        Backlog(tables, OPTIONS).conversion_payloads(), "42", limits=SMALL_LIMITS
    )
    batch_ids = column(outbox.requests(), "batch_id")
    last_id = max(batch_ids, key=lambda batch_id: int(batch_id.split("-")[2]))
    crash_sender = CrashOnceSender(tmp_path / "died", sender)

    outbox.send(
        lambda request: (crash_sender if request.batch_id == last_id else sender)(
            request
        ),
        tasks=1,
    )
    resent_count = len(sender.requests()) - len(batch_ids)
    assert (
        0
        < resent_count
        <= SHARDS_PER_WAVE_TASK * batching.BATCHES_PER_SHARD
        < len(batch_ids) / 2
    )
    assert outbox.outcomes().count() == outbox.size()
