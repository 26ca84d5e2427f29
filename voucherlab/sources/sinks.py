"""Table sinks: retrying overwrites, partition overwrites and the job workspace.

Published tables are Parquet folders.  A write replaces the folder's
content, so publishing the same rows twice leaves them once.  Writes are
retried a fixed number of times; when every attempt fails, the last error is
raised instead of being swallowed.
"""

from __future__ import annotations

import hashlib
import logging
import os
import tempfile
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

DEFAULT_ATTEMPTS = 5

_LOCAL_WORKSPACES: dict[str, str] = {}


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for this library's tables, checkpoints and staging data.

    It lives under the shared checkpoint folder the cluster names in
    ``spark.checkpoint.dir`` (or the one set on the context).  Only a local
    session without either gets a private temporary folder, which is then
    also registered as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        # setCheckpointDir adds a per-application folder; keep its parent so
        # stream checkpoints and published tables outlive the application.
        base = os.path.dirname(sc.getCheckpointDir().rstrip("/"))
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for checkpoints and staging"
            )
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_WORKSPACES:
            _LOCAL_WORKSPACES[key] = tempfile.mkdtemp(prefix="voucherlab-")
        base = _LOCAL_WORKSPACES[key]
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return os.path.join(base, "voucherlab", *parts)


def source_key(*paths: str) -> str:
    """Short stable name for a set of inputs, so outputs of different inputs never mix."""
    digest = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return digest.hexdigest()[:12]


def publish_table(
    df: DataFrame,
    path: str,
    attempts: int = DEFAULT_ATTEMPTS,
    *,
    writer: Callable[[DataFrame, str], None] | None = None,
    backoff_seconds: float = 0.5,
) -> None:
    """Overwrite the Parquet table at ``path`` with ``df``, retrying failed writes.

    ``writer`` replaces the Parquet overwrite (for JDBC or catalog targets).
    After ``attempts`` failures the last error is raised.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    write = writer or (lambda frame, target: frame.write.mode("overwrite").parquet(target))
    last_error: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            write(df, path)
            return
        except Exception as exc:  # any write failure is retried, then re-raised
            last_error = exc
            log.warning("write to %s failed (attempt %d of %d): %s", path, attempt, attempts, exc)
            if attempt < attempts and backoff_seconds > 0:
                time.sleep(backoff_seconds * attempt)
    assert last_error is not None
    raise last_error


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, attempts: int = DEFAULT_ATTEMPTS) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Partitions absent from ``df`` are left as they were. Rows are brought
    together by the partition value; adaptive execution splits large values
    over as many tasks as their size needs and merges small ones.
    """

    def write(frame: DataFrame, target: str) -> None:
        (
            frame.hint("rebalance", partition_col)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(target)
        )

    publish_table(df, path, attempts, writer=write)


def jdbc_writer(url: str, table: str, properties: dict[str, str] | None = None, num_partitions: int = 8):
    """A ``writer`` for ``publish_table`` that overwrites a JDBC table.

    ``num_partitions`` caps the number of concurrent database connections.
    """

    def write(frame: DataFrame, _target: str) -> None:
        (
            frame.coalesce(num_partitions)
            .write.mode("overwrite")
            .option("truncate", "false")
            .jdbc(url, table, properties=properties or {})
        )

    return write


def catalog_writer(table: str):
    """A ``writer`` for ``publish_table`` that overwrites a catalog table."""

    def write(frame: DataFrame, _target: str) -> None:
        frame.write.mode("overwrite").format("parquet").saveAsTable(table)

    return write
