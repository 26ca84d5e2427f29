"""Tables that are replaced while others read them.

A release holds one or more tables under ``<target>/<table>/version=<n>``, written
once and never changed. Only then is it entered in ``<target>/log``. Spark makes a
file that it appends visible in one step, and readers take what the log names. So
they find all tables of a release or none, and keep the old ones if a write fails.

A release may hold dated snapshots. A later release of a date takes the place of the
earlier one; other dates stay. Replaced versions are not deleted, since readers may
still use them. One writer at a time may release to a target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType

from voucherlab.sources.sinks import DEFAULT_ATTEMPTS, publish_table
from voucherlab.sources.tables import is_file

DATE = "snapshot_date"
LOG = f"version bigint, {DATE} date"


class NothingReleased(LookupError):
    """A target has no release, or none for the date asked for."""


def _log(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target}/log"
    return spark.createDataFrame([], LOG) if is_file(path) is None else spark.read.schema(LOG).parquet(path)


def release(tables: dict[str, DataFrame], target: str, dates: DataFrame | None = None, attempts: int = DEFAULT_ATTEMPTS) -> int:
    """Write ``tables`` as a new release of ``target`` and return its version.

    With ``dates``, a table of one date column, every table has a column
    ``snapshot_date`` and the release holds a snapshot for each of the dates, empty
    ones too. Each write is tried up to ``attempts`` times; then the last error is
    raised and readers keep what they had.
    """
    spark = next(iter(tables.values())).sparkSession
    version = (_log(spark, target).agg(F.max("version")).first()[0] or 0) + 1
    for name, table in tables.items():

        def write(frame: DataFrame, path: str) -> None:
            writer = frame.write.mode("overwrite")
            (writer.partitionBy(DATE) if dates is not None else writer).parquet(path)

        publish_table(table, f"{target}/{name}/version={version}", attempts, writer=write)
    entries = spark.range(1).select(F.lit(None).cast("date").alias(DATE)) if dates is None else dates.toDF(DATE).distinct()
    entries = entries.select(F.lit(version).cast("bigint").alias("version"), DATE).coalesce(1)
    publish_table(entries, f"{target}/log", attempts, writer=lambda frame, path: frame.write.mode("append").parquet(path))
    return version


def current_release(spark: SparkSession, target: str, on: dt.date | None = None) -> Row:
    """``snapshot_date`` and ``version`` of the newest snapshot, or of the newest one up to ``on``."""
    log = _log(spark, target)
    if on is not None:
        log = log.where(F.col(DATE) <= F.lit(on))
    newest = log.agg(F.max(F.struct(DATE, "version"))).first()[0]
    if newest is None:
        raise NothingReleased(f"{target} has no release" + (f" up to {on}" if on else ""))
    return newest


def read_release(spark: SparkSession, target: str, name: str, schema: StructType, found: Row) -> DataFrame:
    """Table ``name`` of the release that ``current_release`` found; it stays the same whatever is released later."""
    path = f"{target}/{name}/version={found.version}"
    if found[DATE] is None:
        return spark.read.schema(schema).parquet(path)
    dated = spark.read.schema(StructType([*schema.fields]).add(DATE, DateType())).parquet(path)
    return dated.where(F.col(DATE) == F.lit(found[DATE])).drop(DATE)


def read_snapshots(spark: SparkSession, target: str, name: str, schema: StructType) -> DataFrame:
    """Table ``name`` of all dated snapshots, each from the latest release of its date, with ``snapshot_date``."""
    in_force = _log(spark, target).groupBy(DATE).agg(F.max("version").alias("version"))
    stored = spark.read.schema(StructType([*schema.fields]).add("version", LongType()).add(DATE, DateType())).parquet(f"{target}/{name}")
    return stored.join(in_force, [DATE, "version"]).select(DATE, *schema.names)
