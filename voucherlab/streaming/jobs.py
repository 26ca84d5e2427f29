"""Structured Streaming jobs over raw request bodies and the voucher history.

Every job reads a folder (or a single Parquet file) as a file stream, keeps a
checkpoint, and writes to a sink that stays correct when a batch is
re-executed after a failure or a restart:

* append jobs use the Parquet file sink, whose commit log makes output
  exactly-once;
* jobs whose output is a whole table (running counts, winner tables)
  overwrite that table from ``foreachBatch``, which is idempotent;
* jobs that write several tables per batch write into a folder per batch id,
  so a re-executed batch replaces its own files.

Redeliveries of a request share its id and are identical rows, so
deduplication on ``request_id`` keeps each request once across batches and
restarts.  Without a ``redelivery_horizon`` the ids of all requests stay in
the state store, so such jobs only start with the RocksDB state store, which
keeps them on disk (see ``state_on_disk``).

A backlog is read in batches of at most ``max_files`` files.  Files may be
added to a folder that a stream reads, but not replaced.

``run_available`` processes everything available and returns; the same
query definitions can run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from voucherlab.functions.times import instant_to_ntz, ntz_to_instant
from voucherlab.operators.lookup import resolve_ties
from voucherlab.operators.scoring import BY_ORDERS, SCORE_COLUMNS, score
from voucherlab.operators.segmentation import (
    count_long,
    long_segments,
    segment_history,
    split_winners,
    winners_from_counts,
)
from voucherlab.sources.bodies import body_is_valid, decoded_fields, inspect_bodies, rejection_reason
from voucherlab.plans.jobs import read_published, release_lookups, stage
from voucherlab.sources.releases import current_release
from voucherlab.sources.sinks import publish_table
from voucherlab.sources.tables import BODY_SCHEMA, HISTORY_SCHEMA, is_file

DEFAULT_LATENESS = "6 hours"
MAX_FILES = 1000
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int = MAX_FILES) -> DataFrame:
    """A file stream over a folder of Parquet files, or over one Parquet file, on any file system."""
    if not any(c in path for c in "*?{[") and is_file(path):
        # The file source only accepts a single file through a glob; a
        # one-alternative brace glob names exactly that file.
        path = os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Streams started inside have this setting; the session's own comes back afterwards."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB."""
    return _setting(spark, STATE_STORE, ROCKSDB)


def state_parts(spark: SparkSession, files: int) -> AbstractContextManager[None]:
    """Streams started inside split their state to suit batches of ``files`` files, at most as the session would.

    Every batch reads and writes each part of the state, however few rows it has.
    """
    most = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return _setting(spark, SHUFFLE_PARTITIONS, str(min(most, max(files, spark.sparkContext.defaultParallelism))))


def rows_dropped(query: StreamingQuery) -> int:
    """Rows that a query left out because they came after the watermark, over its recent batches."""
    return sum(o.numRowsDroppedByWatermark for progress in query.recentProgress for o in progress.stateOperators)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"batch={batch_id}")


def first_deliveries(bodies: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Keep the first delivery of each request id in a stream of bodies.

    Without a horizon every request id stays in the state store, which is
    exact whenever copies arrive.  With ``redelivery_horizon`` (for example
    ``"2 days"``) ids are forgotten once the arrival-time watermark passes
    them, bounding the state; copies later than that would pass again.
    """
    if redelivery_horizon is None:
        if bodies.sparkSession.conf.get(STATE_STORE) != ROCKSDB:
            raise ValueError(f"the ids of all requests need the RocksDB state store ({STATE_STORE}), or give a redelivery_horizon")
        return bodies.dropDuplicates(["request_id"])
    timed = bodies.withColumn("_arrival", ntz_to_instant(F.col("received_at")))
    deduped = timed.withWatermark("_arrival", redelivery_horizon).dropDuplicatesWithinWatermark(["request_id"])
    return deduped.drop("_arrival")


def decoded_stream(bodies: DataFrame, redelivery_horizon: str | None = None) -> DataFrame:
    """Decode a stream of bodies and keep the first delivery of each request id.

    Decoding runs map-side before the deduplication shuffle, and the raw
    text is kept only for invalid bodies (for quarantine), so the shuffle
    carries typed fields rather than request bodies.
    """
    inspected = inspect_bodies(bodies)
    decoded = inspected.select(
        "request_id",
        "received_at",
        F.when(~body_is_valid(), F.col("body")).alias("body"),
        body_is_valid().alias("valid"),
        rejection_reason().alias("reason"),
        *decoded_fields(),
    )
    return first_deliveries(decoded, redelivery_horizon)


# ----------------------------------------------------------------- jobs


def dedupe_request_stream(
    spark: SparkSession,
    bodies_path: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int = MAX_FILES,
    redelivery_horizon: str | None = None,
) -> StreamingQuery:
    """Pass each request id on once; redeliveries are dropped (see ``first_deliveries``)."""
    bodies = first_deliveries(read_stream(spark, bodies_path, BODY_SCHEMA, max_files), redelivery_horizon)
    writer = bodies.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger)


def score_request_stream(
    spark: SparkSession,
    bodies_path: str,
    resolved: DataFrame,
    output: str,
    checkpoint: str,
    rule: str = BY_ORDERS,
    trigger: dict | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Decode and score request bodies as they arrive, once per request id.

    ``resolved`` is the tie-resolved lookup (static, broadcast when small).
    A body that fails to decode scores as ``bad_request``; the stream never
    fails on a bad body.  Output rows have the batch scoring columns.
    """
    decoded = decoded_stream(read_stream(spark, bodies_path, BODY_SCHEMA, max_files))
    scored = score(decoded, resolved, "received_at", rule, valid_col="valid").select(*SCORE_COLUMNS)
    writer = scored.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger)


def stream_history_band_counts(
    spark: SparkSession, history_path: str, output: str, checkpoint: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Running row counts per kind, country, segment and amount.

    The complete counts replace the output table after every batch.
    """
    counts = count_long(long_segments(segment_history(read_stream(spark, history_path, HISTORY_SCHEMA, max_files))))

    def write(batch: DataFrame, _batch_id: int) -> None:
        publish_table(batch, output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def stream_voucher_winners(
    spark: SparkSession, history_path: str, target_dir: str, checkpoint: str, trigger: dict | None = None, max_files: int = MAX_FILES
) -> StreamingQuery:
    """Maintain the released winner tables as history rows stream in.

    Running counts live in the state store; after every batch the winners
    of the complete counts are staged, then both tables are released at once.
    """
    counts = count_long(long_segments(segment_history(read_stream(spark, history_path, HISTORY_SCHEMA, max_files))))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()  # the counts are read twice, and must not be counted again
        try:
            winners = stage(winners_from_counts(batch), os.path.join(target_dir, "_staged_winners"))
        finally:
            batch.unpersist()
        release_lookups(winners, target_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def stream_request_status_counts(
    spark: SparkSession,
    bodies_path: str,
    resolved: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Running counts of scored requests per segment kind and status."""
    decoded = decoded_stream(read_stream(spark, bodies_path, BODY_SCHEMA, max_files))
    scored = score(decoded, resolved, "received_at", BY_ORDERS, valid_col="valid")
    counts = scored.groupBy("segment_kind", "status").agg(F.count(F.lit(1)).alias("requests"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        publish_table(batch, output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def hourly_counts_stream(bodies: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Distinct request ids per UTC hour of arrival, with ``lateness`` allowed.

    Rows arriving later than the watermark are dropped; a window is emitted
    once the watermark passes its end. Rows without a request id only move the
    watermark.
    """
    events = bodies.select("request_id", ntz_to_instant(F.col("received_at")).alias("event_time"))
    deduped = events.withWatermark("event_time", lateness).dropDuplicates(["request_id", "event_time"])
    counts = deduped.groupBy(F.window("event_time", "1 hour")).agg(F.count("request_id").alias("requests"))
    return counts.where("requests > 0").select(instant_to_ntz(F.col("window.start")).alias("window_start"), "requests")


def stream_hourly_request_counts(
    spark: SparkSession,
    bodies_path: str,
    output: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    trigger: dict | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Final per-hour distinct request counts, appended once each window closes."""
    counts = hourly_counts_stream(read_stream(spark, bodies_path, BODY_SCHEMA, max_files), lateness)
    writer = counts.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger)


def counts_received(bodies: DataFrame) -> DataFrame:
    """Distinct requests per UTC hour of arrival among all bodies received, late ones included."""
    hours = bodies.select("request_id", F.window("received_at", "1 hour").start.alias("window_start"))
    return hours.groupBy("window_start").agg(F.count_distinct("request_id").alias("requests"))


def with_late_requests(written: DataFrame, received: DataFrame) -> DataFrame:
    """Hourly counts as a stream wrote them, corrected by the requests that came after their hour closed.

    ``received`` also gives the hours that are still open. Hours whose bodies are no
    longer stored keep the count that was written.
    """
    both = written.join(received.withColumnRenamed("requests", "all_requests"), "window_start", "full_outer")
    return both.select("window_start", F.coalesce("all_requests", "requests").alias("requests"))


def stream_quarantine_bad_bodies(
    spark: SparkSession,
    bodies_path: str,
    resolved: DataFrame,
    quarantine: str,
    scored_output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Route invalid bodies to a quarantine table and score the valid ones.

    Each batch writes both outputs into its own batch folder, so a
    re-executed batch replaces exactly what it wrote before.
    """
    decoded = decoded_stream(read_stream(spark, bodies_path, BODY_SCHEMA, max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # both tables read it, and it must not be decoded again
        try:
            bad = batch.where(~F.col("valid")).select("request_id", "received_at", "body", "reason")
            good = batch.where(F.col("valid"))
            publish_table(bad, _batch_folder(quarantine, batch_id))
            scored = score(good, resolved, "received_at", BY_ORDERS, valid_col="valid").select(*SCORE_COLUMNS)
            publish_table(scored, _batch_folder(scored_output, batch_id))
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def stream_rescore_on_republish(
    spark: SparkSession,
    bodies_path: str,
    lookup_dir: str,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files: int = MAX_FILES,
) -> StreamingQuery:
    """Score the request stream against whatever lookup tables are released now.

    The lookups in ``lookup_dir`` may be released anew at any time, without dates; a release takes
    effect from the next batch on without a restart.  The version that a batch
    uses is written down before its scores are, so a repeated batch gives the
    same scores.  Each batch has its own folder and names its ``lookup_version``.
    """
    decoded = decoded_stream(read_stream(spark, bodies_path, BODY_SCHEMA, max_files))

    def version_for(session: SparkSession, batch_id: int) -> int:
        chosen = _batch_folder(f"{output}-versions", batch_id)
        if is_file(f"{chosen}/_SUCCESS") is None:
            version = current_release(session, lookup_dir).version
            publish_table(session.range(1).select(F.lit(version).cast("bigint").alias("version")), chosen)
        return session.read.parquet(chosen).first().version

    def write(batch: DataFrame, batch_id: int) -> None:
        version = version_for(batch.sparkSession, batch_id)
        resolved = resolve_ties(read_published(batch.sparkSession, lookup_dir, version=version))
        scored = score(batch, resolved, "received_at", BY_ORDERS, valid_col="valid").select(*SCORE_COLUMNS)
        used = {"scored_in_batch": F.lit(batch_id), "lookup_version": F.lit(version).cast("bigint")}
        publish_table(scored.withColumns(used), _batch_folder(output, batch_id))

    writer = decoded.writeStream.foreachBatch(write)
    return _start(writer, checkpoint, trigger)


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """All batch folders written by a ``foreachBatch`` job, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop("batch") if "batch" in df.columns else df
