"""Reading the stored tables.

Every table is a Parquet dataset (a file or a folder of files) named after
the table inside a data folder.  Reads declare the expected schema and check
it against the stored one before any row is read, so a renamed or retyped
column fails the job instead of yielding wrong results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from voucherlab.functions.bands import FREQUENT, RECENCY

_TYPES = {
    "STRING": StringType(),
    "DOUBLE": DoubleType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """Schema from ``name TYPE, ...`` text (no session needed); every column nullable."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


HISTORY_SCHEMA = _schema(
    "timestamp STRING, country_code STRING, last_order_ts STRING, first_order_ts STRING, "
    "total_orders STRING, voucher_amount DOUBLE"
)
REQUEST_SCHEMA = _schema(
    "request_id BIGINT, customer_id BIGINT, country_code STRING, last_order_ts STRING, "
    "first_order_ts STRING, total_orders BIGINT, segment_name STRING, requested_at TIMESTAMP_NTZ"
)
BODY_SCHEMA = _schema("request_id BIGINT, received_at TIMESTAMP_NTZ, body STRING")
DELIVERY_SCHEMA = _schema("delivery_id BIGINT, request_id BIGINT, received_at TIMESTAMP_NTZ")
FREQUENCY_LOOKUP_SCHEMA = _schema("country_code STRING, frequent_segment INT, voucher_amount DOUBLE")
RECENCY_LOOKUP_SCHEMA = _schema("country_code STRING, recency_segment INT, voucher_amount DOUBLE")

TABLE_SCHEMAS = {
    "voucher_history": HISTORY_SCHEMA,
    "voucher_requests": REQUEST_SCHEMA,
    "request_bodies": BODY_SCHEMA,
    "request_deliveries": DELIVERY_SCHEMA,
    "frequency_lookup": FREQUENCY_LOOKUP_SCHEMA,
    "recency_lookup": RECENCY_LOOKUP_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def _status(path: str):
    """What the file system that Spark reads ``path`` with says about it, local or remote; None if nothing is there."""
    session = SparkSession.active()
    place = session._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(session._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(place) if files.exists(place) else None


def is_file(path: str) -> bool | None:
    """Whether a file lies at ``path``; False for a folder, None if there is nothing."""
    found = _status(path)
    return found and found.isFile()


def file_stamp(path: str) -> str:
    """Size and time of a file, which change when it is replaced; a folder gives its path only, as files may be added."""
    found = _status(path)
    return f"{path} {found.getLen()} {found.getModificationTime()}" if found and found.isFile() else path


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir``, on any file system: ``name.parquet`` if it exists, else ``name``."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    return os.path.join(data_dir, name) if is_file(candidate) is None else candidate


def check_schema(df: DataFrame, expected: StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless every expected column exists with its type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_checked(spark: SparkSession, path: str, expected: StructType, what: str) -> DataFrame:
    """Read Parquet at ``path``, validate its footer schema, select the expected columns."""
    df = spark.read.parquet(path)
    check_schema(df, expected, what)
    return df.select(*[F.col(f.name) for f in expected.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its schema checked."""
    return read_checked(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], name)


def scan_history(spark: SparkSession, path: str) -> DataFrame:
    """The raw voucher history: six columns exactly as stored, every row.

    Fails before reading rows when a column is missing or has another type.
    """
    return read_checked(spark, path, HISTORY_SCHEMA, "voucher history")


def stack_lookups(frequency: DataFrame, recency: DataFrame) -> DataFrame:
    """Both lookups as one table of ``segment_kind, country_code, segment, voucher_amount``."""
    freq = frequency.select(
        F.lit(FREQUENT).alias("segment_kind"),
        "country_code",
        F.col(FREQUENT).cast("int").alias("segment"),
        "voucher_amount",
    )
    rec = recency.select(
        F.lit(RECENCY).alias("segment_kind"),
        "country_code",
        F.col(RECENCY).cast("int").alias("segment"),
        "voucher_amount",
    )
    return freq.unionByName(rec)


def scan_published(spark: SparkSession, frequency_path: str, recency_path: str) -> DataFrame:
    """Read both published lookup tables back as one stacked table."""
    frequency = read_checked(spark, frequency_path, FREQUENCY_LOOKUP_SCHEMA, "frequency lookup")
    recency = read_checked(spark, recency_path, RECENCY_LOOKUP_SCHEMA, "recency lookup")
    return stack_lookups(frequency, recency)
