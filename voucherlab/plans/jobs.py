"""End-to-end jobs: build and publish lookups, score and publish requests.

Jobs take explicit paths.  Intermediate results that are read more than once
(the winners of a build) are written once to a staging folder and read back,
which cuts lineage and makes the publish steps cheap, repeatable and safe to
retry after executor loss.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from voucherlab.functions.bands import FREQUENT, RECENCY, SEGMENT_KINDS
from voucherlab.operators.campaign import FACTS, ORIGIN, campaign_day, due_vouchers, latest_facts
from voucherlab.operators.lookup import resolve_ties
from voucherlab.operators.monthly import amount_changes, monthly_counts, monthly_winners
from voucherlab.operators.quality import with_quarantine_reasons
from voucherlab.operators.rollout import choose_rows, compare_coverage
from voucherlab.operators.scoring import BY_ORDERS, SCORE_COLUMNS, score
from voucherlab.operators.segmentation import segment_history, split_winners, voucher_winners
from voucherlab.operators.tuning import band_hits, best_limits, compare_limits, measured_uses
from voucherlab.sources.releases import DATE, NothingReleased, current_release, read_release, read_snapshots, release
from voucherlab.sources.sinks import DEFAULT_ATTEMPTS, catalog_writer, overwrite_partitions, publish_table
from voucherlab.sources.tables import (
    FREQUENCY_LOOKUP_SCHEMA,
    RECENCY_LOOKUP_SCHEMA,
    REQUEST_SCHEMA,
    check_schema,
    scan_history,
    stack_lookups,
)

FREQUENCY_TABLE = "frequency_table"
RECENCY_TABLE = "recency_table"
CUSTOMER_TABLE = "customer_vouchers"
CUSTOMER_SCHEMA = StructType(
    [StructField("customer_id", LongType())]
    + [f for f in REQUEST_SCHEMA.fields if f.name in (*ORIGIN, *FACTS)]
    + [StructField("campaign_date", DateType())]
    + [StructField(name, IntegerType()) for name in SEGMENT_KINDS]
    + [StructField(name, DoubleType()) for name in ("frequent_amount", "recency_amount")]
)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored copy."""
    publish_table(df, path)
    return df.sparkSession.read.parquet(path)


def release_lookups(winners: DataFrame, target_dir: str, dates: DataFrame | None = None, attempts: int = DEFAULT_ATTEMPTS) -> int:
    """Release both lookup tables from stacked winners; readers see both at once.

    ``winners`` should be stored, since each table reads it. With ``dates`` it has a
    column ``snapshot_date`` and holds a snapshot for each date.
    """
    keep = [] if dates is None else [DATE]
    frequency, recency = split_winners(winners, *keep)
    return release({FREQUENCY_TABLE: frequency, RECENCY_TABLE: recency}, target_dir, dates, attempts)


def build_voucher_tables(spark: SparkSession, history_path: str, target_dir: str, attempts: int = DEFAULT_ATTEMPTS) -> int:
    """Rebuild both lookup tables from the history and release them in ``target_dir``.

    The winners of both kinds are computed from one scan and staged before
    anything is released, so a failed build leaves the previous tables in
    force.  Each table is written with up to ``attempts`` tries.  Returns the
    version that readers get from now on.
    """
    history = scan_history(spark, history_path)
    winners = stage(voucher_winners(segment_history(history)), os.path.join(target_dir, "_staged_winners"))
    return release_lookups(winners, target_dir, attempts=attempts)


def read_published(spark: SparkSession, target_dir: str, on: dt.date | None = None, version: int | None = None) -> DataFrame:
    """The lookups released last, stacked as ``segment_kind, country_code, segment, voucher_amount``.

    ``on`` asks for the dated snapshot in force on that day, ``version`` for one release without dates.
    """
    found = current_release(spark, target_dir, on) if version is None else Row(snapshot_date=None, version=version)
    frequency = read_release(spark, target_dir, FREQUENCY_TABLE, FREQUENCY_LOOKUP_SCHEMA, found)
    recency = read_release(spark, target_dir, RECENCY_TABLE, RECENCY_LOOKUP_SCHEMA, found)
    return stack_lookups(frequency, recency)


def lookup_snapshot_history(spark: SparkSession, history_path: str, target_dir: str, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """Release a snapshot of both lookups for each month of use, and return every key's amount over the snapshots.

    A month's snapshot is dated by its first day and holds the winners of all uses up
    to its end. The history is scanned once. A second run replaces the snapshots by
    equal ones.
    """
    counts = stage(monthly_counts(scan_history(spark, history_path)), os.path.join(target_dir, "_staged_counts"))
    winners = stage(monthly_winners(counts), os.path.join(target_dir, "_staged_winners"))
    months = counts.where("month is not null").select("month")
    release_lookups(winners.withColumnRenamed("build_month", DATE), target_dir, months, attempts)
    tables = {FREQUENT: (FREQUENCY_TABLE, FREQUENCY_LOOKUP_SCHEMA), RECENCY: (RECENCY_TABLE, RECENCY_LOOKUP_SCHEMA)}
    stored = [
        read_snapshots(spark, target_dir, name, schema).select(
            F.col(DATE).alias("build_month"), F.lit(kind).alias("segment_kind"), "country_code", F.col(kind).alias("segment"), "voucher_amount"
        )
        for kind, (name, schema) in tables.items()
    ]
    return amount_changes(stored[0].unionByName(stored[1]))


def release_where_better(spark: SparkSession, history_path: str, requests: DataFrame, target_dir: str, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """Rebuild the lookups in ``target_dir`` and release them where no fewer ``requests`` get a voucher than now.

    Other countries keep their current rows. Readers see both old tables or both new
    ones, and keep the old ones if the run fails. Returns the verdict on each country.
    """
    current = read_published(spark, target_dir)
    rebuilt = stage(voucher_winners(segment_history(scan_history(spark, history_path))), os.path.join(target_dir, "_staged_winners"))
    verdicts = stage(compare_coverage(requests, current, rebuilt), os.path.join(target_dir, "_staged_verdicts"))
    release_lookups(choose_rows(current, rebuilt, verdicts), target_dir, attempts=attempts)
    return verdicts


def tune_band_limits(spark: SparkSession, history_path: str, target_dir: str) -> DataFrame:
    """Limits for both kinds of bands under which most past uses had their band's most used amount, beside today's.

    ``target_dir`` takes the counts and bands on the way.
    """
    uses = stage(measured_uses(scan_history(spark, history_path)), os.path.join(target_dir, "uses"))
    bands = stage(band_hits(uses), os.path.join(target_dir, "bands"))
    return compare_limits(uses, best_limits(bands))


def update_customer_vouchers(requests: DataFrame, resolved: DataFrame, target_dir: str, attempts: int = DEFAULT_ATTEMPTS) -> int:
    """Bring the campaign table in ``target_dir`` up to date with a further batch of requests.

    Customers keep the facts of their latest request, whatever the order of the batches,
    and all move on to the day after the latest request known. A repeated batch changes
    nothing; an empty one brings in the amounts of new lookups. Returns the table's version.
    """
    facts = requests.select("customer_id", *ORIGIN, *FACTS)
    try:
        facts = facts.unionByName(_stored_customers(requests.sparkSession, target_dir).select(*facts.columns))
    except NothingReleased:
        pass
    due = due_vouchers(latest_facts(facts), resolved, campaign_day(facts))
    return release({CUSTOMER_TABLE: due.select(*CUSTOMER_SCHEMA.names)}, target_dir, attempts=attempts)


def _stored_customers(spark: SparkSession, target_dir: str) -> DataFrame:
    return read_release(spark, target_dir, CUSTOMER_TABLE, CUSTOMER_SCHEMA, current_release(spark, target_dir))


def read_customer_vouchers(spark: SparkSession, target_dir: str) -> DataFrame:
    """The campaign table as ``update_customer_vouchers`` left it, one row per known customer."""
    return _stored_customers(spark, target_dir).where("customer_id is not null")


def publish_lookup(df: DataFrame, path: str, kind: str = FREQUENT, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """Overwrite a lookup table at ``path`` with ``df`` and read it back.

    Publishing the same rows twice leaves them once.
    """
    schema = FREQUENCY_LOOKUP_SCHEMA if kind == FREQUENT else RECENCY_LOOKUP_SCHEMA
    check_schema(df, schema, f"{kind} lookup rows")
    publish_table(df.select(*[F.col(f.name) for f in schema.fields]), path, attempts)
    return df.sparkSession.read.parquet(path)


def scored_with_dates(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Scores of typed requests plus ``request_date``, the UTC date of ``requested_at``."""
    scored = score(requests, resolved, "requested_at", BY_ORDERS, keep=["requested_at"])
    return scored.select(*SCORE_COLUMNS, F.col("requested_at").cast("date").alias("request_date"))


def publish_scored_requests(scored: DataFrame, path: str, attempts: int = DEFAULT_ATTEMPTS) -> DataFrame:
    """Write scores partitioned by ``request_date``, replacing only the dates present.

    Returns the stored table.
    """
    overwrite_partitions(scored, path, "request_date", attempts)
    return scored.sparkSession.read.parquet(path)


def rebuild_and_rescore(
    spark: SparkSession,
    history_path: str,
    requests: DataFrame,
    target_dir: str,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Rebuild and publish the lookups, then score ``requests`` against them."""
    build_voucher_tables(spark, history_path, target_dir, attempts)
    resolved = resolve_ties(read_published(spark, target_dir))
    return score(requests, resolved, "requested_at", BY_ORDERS)


def quarantine_history(history: DataFrame, target_dir: str, attempts: int = DEFAULT_ATTEMPTS) -> tuple[DataFrame, DataFrame]:
    """Split the history into clean and quarantined rows in one scan and one write.

    Rows are written partitioned by ``row_status``, ``clean`` or ``quarantined``.
    Returns both tables as stored, the second with its ``reasons``; either may be
    empty.
    """
    annotated = with_quarantine_reasons(history).withColumn(
        "row_status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined"))
    )
    publish_table(
        annotated,
        target_dir,
        attempts,
        writer=lambda frame, target: frame.write.mode("overwrite").partitionBy("row_status").parquet(target),
    )
    stored = history.sparkSession.read.schema(annotated.schema).parquet(target_dir)
    clean, quarantined = (stored.where(F.col("row_status") == status).drop("row_status") for status in ("clean", "quarantined"))
    return clean.drop("reasons"), quarantined


def reset_tables(spark: SparkSession, target_dir: str, attempts: int = DEFAULT_ATTEMPTS) -> int:
    """Release two empty lookup tables in ``target_dir`` (for a full refresh).

    Repeatable: running it again, or where nothing was released, leaves the same
    two empty tables.
    """
    empty = {FREQUENCY_TABLE: FREQUENCY_LOOKUP_SCHEMA, RECENCY_TABLE: RECENCY_LOOKUP_SCHEMA}
    return release({name: spark.createDataFrame([], schema) for name, schema in empty.items()}, target_dir, attempts=attempts)


def reset_catalog_tables(spark: SparkSession, database: str) -> tuple[str, str]:
    """Create (or empty) the two lookup tables in a catalog database.

    Uses plain Spark SQL DDL: ``CREATE DATABASE IF NOT EXISTS`` then, per
    table, ``DROP TABLE IF EXISTS`` and ``CREATE TABLE ... USING parquet``.
    Only these two tables are dropped; the database and its other tables
    are left alone.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for table, schema in ((FREQUENCY_TABLE, FREQUENCY_LOOKUP_SCHEMA), (RECENCY_TABLE, RECENCY_LOOKUP_SCHEMA)):
        name = f"`{database}`.`{table}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet")
        names.append(f"{database}.{table}")
    return names[0], names[1]


def publish_catalog_lookups(
    winners: DataFrame, database: str, attempts: int = DEFAULT_ATTEMPTS
) -> tuple[str, str]:
    """Overwrite the two catalog lookup tables from stacked winners (with retries)."""
    frequency, recency = split_winners(winners)
    names = (f"{database}.{FREQUENCY_TABLE}", f"{database}.{RECENCY_TABLE}")
    publish_table(frequency, names[0], attempts, writer=catalog_writer(names[0]))
    publish_table(recency, names[1], attempts, writer=catalog_writer(names[1]))
    return names


def read_catalog_lookups(spark: SparkSession, database: str) -> DataFrame:
    """Both catalog lookup tables stacked as ``segment_kind, country_code, segment, voucher_amount``."""
    frequency = spark.table(f"{database}.{FREQUENCY_TABLE}")
    recency = spark.table(f"{database}.{RECENCY_TABLE}")
    check_schema(frequency, FREQUENCY_LOOKUP_SCHEMA, "frequency table")
    check_schema(recency, RECENCY_LOOKUP_SCHEMA, "recency table")
    return stack_lookups(frequency, recency)


def publish_and_reset(spark: SparkSession, frequency: DataFrame, recency: DataFrame, target_dir: str) -> DataFrame:
    """Release both lookups in ``target_dir``, reset them, and report the rows found before and after."""
    release_lookups(stack_lookups(frequency, recency), target_dir)
    before = read_published(spark, target_dir)
    reset_tables(spark, target_dir)
    found = before.select("segment_kind", F.lit("rows_before").alias("when")).union(
        read_published(spark, target_dir).select("segment_kind", F.lit("rows_after").alias("when"))
    )
    counts = {(r.segment_kind, r.when): r["count"] for r in found.groupBy("segment_kind", "when").count().collect()}
    rows = [(kind, *[counts.get((kind, when), 0) for when in ("rows_before", "rows_after")]) for kind in (FREQUENT, RECENCY)]
    return spark.createDataFrame(rows, "segment_kind string, rows_before bigint, rows_after bigint")
