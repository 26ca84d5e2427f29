"""Streaming jobs: equal to batch, exactly once across restarts, lateness and republish.

Bodies below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import as_multiset
from voucherlab.operators.lookup import resolve_ties
from voucherlab.operators.scoring import BY_ORDERS, SCORE_COLUMNS, score
from voucherlab.plans import queries
from voucherlab.plans.jobs import release_lookups
from voucherlab.sources.bodies import decode_request_bodies
from voucherlab.sources.tables import BODY_SCHEMA, stack_lookups
from voucherlab.streaming import jobs as streams
from voucherlab.streaming import replay
from voucherlab.streaming.replay import Replay, arrival_parts

T0 = dt.datetime(2021, 10, 1, 10, 0)


def body(country="Peru", segment="frequent_segment", orders=7, last="2021-09-01 00:00:00"):
    return json.dumps(
        {"customer_id": 1, "country_code": country, "last_order_ts": last, "first_order_ts": "2020-01-01 00:00:00",
         "total_orders": orders, "segment_name": segment}
    )


def write_part(spark, folder, name, rows):
    spark.createDataFrame(rows, BODY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def lookup(spark, amount=1000.0):
    freq = spark.createDataFrame([("Peru", b, amount + b) for b in (-1, 0, 5, 14, 38)], "country_code string, frequent_segment int, voucher_amount double")
    rec = spark.createDataFrame([("Peru", b, amount + 100 + b) for b in (-1, 0, 30, 61, 91, 121, 181)], "country_code string, recency_segment int, voucher_amount double")
    return freq, rec


def test_score_stream_equals_batch_and_survives_restart(spark, scratch):
    src = os.path.join(scratch, "bodies")
    first = [
        (1, T0, body()),
        (2, T0 + dt.timedelta(minutes=5), body(segment="recency_segment")),
        (3, T0 + dt.timedelta(minutes=6), "{oops"),
        (1, T0, body()),
    ]
    second = [(1, T0, body()), (4, T0 + dt.timedelta(hours=1), body(orders=40)), (5, T0, '{"total_orders":null}')]
    write_part(spark, src, "part-a", first)
    resolved = resolve_ties(stack_lookups(*lookup(spark)))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streams.run_available(streams.score_request_stream(spark, os.path.join(src, "*"), resolved, out, ck))
    write_part(spark, src, "part-b", second)
    streams.run_available(streams.score_request_stream(spark, os.path.join(src, "*"), resolved, out, ck))
    streams.run_available(streams.score_request_stream(spark, os.path.join(src, "*"), resolved, out, ck))
    got = spark.read.parquet(out).select(*SCORE_COLUMNS)
    assert got.count() == 5 and got.select("request_id").distinct().count() == 5
    all_rows = spark.createDataFrame(first + second, BODY_SCHEMA)
    decoded = decode_request_bodies(all_rows).dropDuplicates(["request_id"])
    batch = score(decoded, resolved, "received_at", BY_ORDERS, valid_col="valid").select(*SCORE_COLUMNS)
    assert as_multiset(got.collect()) == as_multiset(batch.collect())
    statuses = {r.request_id: r.status for r in got.collect()}
    assert statuses[3] == "bad_request" and statuses[5] == "bad_request" and statuses[1] == "ok"


def test_hourly_counts_drop_rows_beyond_lateness(spark, scratch):
    src = os.path.join(scratch, "bodies")
    write_part(spark, src, "part-a", [(1, T0, "{}"), (2, T0 + dt.timedelta(hours=3), "{}"), (3, T0 + dt.timedelta(hours=12), "{}")])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    streams.run_available(streams.stream_hourly_request_counts(spark, os.path.join(src, "*"), out, ck))
    late = [(4, T0 + dt.timedelta(hours=5), "{}"), (5, T0 + dt.timedelta(hours=7), "{}"), (3, T0 + dt.timedelta(hours=12), "{}")]
    write_part(spark, src, "part-b", late)
    streams.run_available(streams.stream_hourly_request_counts(spark, os.path.join(src, "*"), out, ck))
    write_part(spark, src, "part-c", [(6, T0 + dt.timedelta(hours=30), "{}")])
    streams.run_available(streams.stream_hourly_request_counts(spark, os.path.join(src, "*"), out, ck))
    closed = {r.window_start: r.requests for r in spark.read.parquet(out).collect()}
    # Watermark after the first batch is 12h - 6h = 16:00: the 15:00 row is dropped, 17:00 kept.
    assert closed == {T0: 1, T0 + dt.timedelta(hours=3): 1, T0 + dt.timedelta(hours=7): 1, T0 + dt.timedelta(hours=12): 1}


def test_hourly_query_equals_batch_count(spark, sf_small):
    got = {r.window_start: r.requests for r in queries.stream_hourly_request_counts(spark, sf_small).collect()}
    bodies = spark.read.parquet(os.path.join(sf_small, "request_bodies.parquet"))
    batch = bodies.groupBy(F.window("received_at", "1 hour").start.alias("w")).agg(F.count_distinct("request_id").alias("n"))
    assert got == {r.w: r.n for r in batch.collect()}


def test_stream_winners_and_counts_equal_batch(spark, sf_small):
    assert as_multiset(queries.stream_voucher_winners(spark, sf_small).collect()) == as_multiset(
        queries.build_voucher_tables(spark, sf_small).collect()
    )
    from voucherlab.operators.segmentation import count_long

    batch = count_long(queries._long(spark, sf_small))
    assert as_multiset(queries.stream_history_band_counts(spark, sf_small).collect()) == as_multiset(batch.collect())


def test_stream_status_counts_equal_batch(spark, sf_small):
    decoded = decode_request_bodies(queries._bodies(spark, sf_small)).dropDuplicates(["request_id"])
    batch = score(decoded, queries._resolved(spark, sf_small), "received_at", BY_ORDERS, valid_col="valid")
    expected = batch.groupBy("segment_kind", "status").count()
    assert as_multiset(queries.stream_request_status_counts(spark, sf_small).collect()) == as_multiset(expected.collect())
    streamed = queries.score_request_stream(spark, sf_small)
    assert as_multiset(streamed.collect()) == as_multiset(batch.select(*SCORE_COLUMNS).collect())


def test_dedupe_and_quarantine_queries(spark, sf_small):
    deduped = queries.dedupe_request_stream(spark, sf_small)
    bodies = queries._bodies(spark, sf_small)
    assert deduped.count() == bodies.select("request_id").distinct().count() == deduped.select("request_id").distinct().count()
    quarantined = queries.stream_quarantine_bad_bodies(spark, sf_small)
    invalid = decode_request_bodies(bodies).where(~F.col("valid")).select("request_id").distinct()
    assert sorted(r[0] for r in quarantined.select("request_id").collect()) == sorted(r[0] for r in invalid.collect())
    assert {r[0] for r in quarantined.select("reason").distinct().collect()} <= {"unreadable", "null_field", "bad_type"}


def test_rescore_sees_republished_lookups(spark, scratch):
    src = os.path.join(scratch, "bodies")
    lookups = os.path.join(scratch, "lookups")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    first = release_lookups(stack_lookups(*lookup(spark, 1000.0)), lookups)
    write_part(spark, src, "part-a", [(1, T0, body(orders=3))])
    streams.run_available(streams.stream_rescore_on_republish(spark, os.path.join(src, "*"), lookups, out, ck))
    second = release_lookups(stack_lookups(*lookup(spark, 5000.0)), lookups)
    write_part(spark, src, "part-b", [(2, T0, body(orders=3))])
    streams.run_available(streams.stream_rescore_on_republish(spark, os.path.join(src, "*"), lookups, out, ck))
    got = {r.request_id: (r.voucher_amount, r.lookup_version) for r in streams.read_batches(spark, out).collect()}
    assert got == {1: (1000.0, first), 2: (5000.0, second)}


def test_repeated_batch_keeps_its_lookups(spark, scratch):
    src, lookups, out = (os.path.join(scratch, name) for name in ("bodies", "lookups", "out"))
    write_part(spark, src, "part-a", [(1, T0, body(orders=3))])
    for k, amount in enumerate((1000.0, 5000.0)):
        release_lookups(stack_lookups(*lookup(spark, amount)), lookups)
        # A lost checkpoint makes the stream run its first batch again.
        streams.run_available(streams.stream_rescore_on_republish(spark, os.path.join(src, "*"), lookups, out, f"{scratch}/ck{k}"))
        assert [r.voucher_amount for r in streams.read_batches(spark, out).collect()] == [1000.0]


def test_bounded_dedupe_matches_exact_within_horizon(spark, scratch):
    src = os.path.join(scratch, "bodies")
    write_part(spark, src, "part-a", [(1, T0, "{}"), (2, T0 + dt.timedelta(hours=1), "{}"), (1, T0, "{}")])
    write_part(spark, src, "part-b", [(2, T0 + dt.timedelta(hours=1), "{}"), (3, T0 + dt.timedelta(hours=2), "{}")])
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = streams.dedupe_request_stream(spark, os.path.join(src, "*"), out, ck, redelivery_horizon="1 day")
    streams.run_available(q)
    assert sorted(r.request_id for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_late_rows_of_a_replayed_table_are_dropped_and_counted(spark, scratch):
    path, hour = os.path.join(scratch, "bodies"), dt.timedelta(hours=1)
    rows = [(1, T0, "a"), (2, T0 + 5 * hour, "b"), (3, T0 + 4 * hour + hour / 2, "c"), (4, T0 + 6 * hour, "d"), (5, T0 + hour, "late"), (4, T0 + 6 * hour, "d")]
    spark.createDataFrame(rows, BODY_SCHEMA).coalesce(1).write.parquet(path)
    replay = Replay(arrival_parts(spark, path, BODY_SCHEMA, 3), f"{scratch}/replay")
    assert {r.part: r.ids for r in replay.rows.groupBy("part").agg(F.sort_array(F.collect_list("request_id")).alias("ids")).collect()} == {0: [1, 2], 1: [3, 4], 2: [4, 5]}
    replay.hand_over(0, 1, 2)
    replay.close("received_at", "1 hour", "2 hours")
    query = streams.stream_hourly_request_counts(spark, replay.path, f"{scratch}/out", f"{scratch}/ck", "1 hour", max_files=1)
    streams.run_available(query)
    assert {r.window_start: r.requests for r in spark.read.parquet(f"{scratch}/out").collect()} == {T0: 1, T0 + 4 * hour: 1, T0 + 5 * hour: 1, T0 + 6 * hour: 1}
    assert streams.rows_dropped(query) == 1


def test_large_parts_become_several_files_and_one_batch_each(spark, scratch, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 20)
    write_part(spark, scratch, "bodies", [(k, T0 + dt.timedelta(minutes=k), "{}") for k in range(120)])
    parts = replay.Replay(arrival_parts(spark, f"{scratch}/bodies", BODY_SCHEMA, 2), f"{scratch}/replay")
    parts.hand_over(0, 1)
    assert [len(glob.glob(f"{parts.inbox}/part-{k}/*.parquet")) for k in (0, 1)] == [3, 3]
    query = streams.dedupe_request_stream(spark, parts.path, f"{scratch}/out", f"{scratch}/ck", max_files=parts.files)
    streams.run_available(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [60, 60]


def test_replayed_streams_split_their_state_by_batch_size(spark, sf_small):
    before = spark.conf.get(streams.SHUFFLE_PARTITIONS)
    spark.conf.set(streams.SHUFFLE_PARTITIONS, "9")
    try:
        queries.stream_late_request_drop(spark, sf_small, parts=1)
        assert spark.conf.get(streams.SHUFFLE_PARTITIONS) == "9"
        with streams.state_parts(spark, 1):
            assert spark.conf.get(streams.SHUFFLE_PARTITIONS) == str(min(9, spark.sparkContext.defaultParallelism))
        with streams.state_parts(spark, 50):
            assert spark.conf.get(streams.SHUFFLE_PARTITIONS) == "9"
    finally:
        spark.conf.set(streams.SHUFFLE_PARTITIONS, before)


def test_counted_and_dropped_requests_add_up(spark, sf_small):
    bodies = queries._bodies(spark, sf_small)
    batch = {r.window_start: r.requests for r in streams.counts_received(bodies).collect()}
    late = queries.stream_late_request_drop(spark, sf_small).collect()
    assert {r.window_start: r.requests + r.dropped for r in late} == batch
    assert all(r.dropped >= 0 for r in late) and sum(r.dropped for r in late) < sum(batch.values()) / 10


def test_counts_written_early_are_corrected(spark):
    schema = "window_start timestamp_ntz, requests bigint"
    written = spark.createDataFrame([(T0, 1), (T0 + dt.timedelta(hours=1), 4)], schema)
    received = spark.createDataFrame([(T0, 3), (T0 + dt.timedelta(hours=2), 2)], schema)
    rows = streams.with_late_requests(written, received).collect()
    assert sorted(r.requests for r in rows) == [2, 3, 4] and {r.window_start: r.requests for r in rows}[T0] == 3


def test_rescored_requests_use_both_releases(spark, sf_small):
    rows = queries.stream_rescore_on_republish(spark, sf_small)
    stored, rebuilt = queries._resolved(spark, sf_small), resolve_ties(queries.build_voucher_tables(spark, sf_small))
    decoded = decode_request_bodies(queries._bodies(spark, sf_small)).dropDuplicates(["request_id"])
    expected = {
        version: {tuple(r) for r in score(decoded, lookups, "received_at", BY_ORDERS, valid_col="valid").select(*SCORE_COLUMNS).collect()}
        for version, lookups in ((1, stored), (2, rebuilt))
    }
    found = rows.collect()
    assert {r.lookup_version for r in found} == {1, 2} and {r.scored_in_batch for r in found} == {0, 1, 2, 3}
    assert all(tuple(r)[: len(SCORE_COLUMNS)] in expected[r.lookup_version] for r in found)
    assert sorted(r.request_id for r in found) == sorted(r.request_id for r in decoded.select("request_id").collect())


def test_all_request_ids_need_a_state_store_on_disk(spark, scratch):
    write_part(spark, scratch, "part-a", [(1, T0, "{}")])
    before = spark.conf.get(streams.STATE_STORE)
    spark.conf.set(streams.STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        with pytest.raises(ValueError, match="RocksDB"):
            streams.dedupe_request_stream(spark, f"{scratch}/*", f"{scratch}/out", f"{scratch}/ck")
        with streams.state_on_disk(spark):
            streams.run_available(streams.dedupe_request_stream(spark, f"{scratch}/part-*", f"{scratch}/out", f"{scratch}/ck"))
        assert "HDFSBacked" in spark.conf.get(streams.STATE_STORE)
    finally:
        spark.conf.set(streams.STATE_STORE, before)


def test_backlog_is_read_in_batches(spark, scratch):
    for k in range(3):
        write_part(spark, f"{scratch}/in", f"part-{k}", [(k, T0, "{}")])
    query = streams.dedupe_request_stream(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/ck", max_files=1)
    streams.run_available(query)
    assert [p.numInputRows for p in query.recentProgress if p.numInputRows] == [1, 1, 1]


def test_replaced_input_file_starts_afresh(spark, scratch):
    for ids in ([1, 2], [3]):
        pq.write_table(pa.table({"request_id": ids, "received_at": pa.array([T0] * len(ids), pa.timestamp("us")), "body": ["{}"] * len(ids)}), f"{scratch}/request_bodies.parquet")
        assert sorted(r.request_id for r in queries.dedupe_request_stream(spark, scratch).collect()) == ids
