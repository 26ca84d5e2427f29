"""Replay a stored table to a stream in the order in which its rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voucherlab.plans.jobs import stage


def arrival_parts(spark: SparkSession, path: str, schema: StructType, parts: int) -> DataFrame:
    """The rows of a Parquet table with ``part``, their place in storage order in ``parts`` equal steps from 0."""
    rows = spark.read.schema(schema).parquet(path)
    placed = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    place = F.floor((F.col("_before") + F.col("_row")) * parts / F.col("_all")).cast("int")
    return placed.join(files, "_file").select(*schema.names, place.alias("part"))


# A task writes and a stream's task reads about so many rows of a part.
ROWS_PER_FILE = 25_000


class Replay:
    """Parts of a table that are handed to a stream one after the other.

    Each part becomes ``files`` files in ``inbox``, more for larger parts. Started
    with ``max_files=files``, a stream takes each part as a batch of its own.
    """

    def __init__(self, parts: DataFrame, folder: str):
        self.rows = stage(parts, f"{folder}/parts")
        smallest = self.rows.groupBy("part").count().agg(F.min("count")).first()[0] or 0
        self.inbox, self.files = f"{folder}/inbox", max(1, smallest // ROWS_PER_FILE)

    def hand_over(self, *parts: int) -> None:
        for part in parts:
            self._add(self.rows.where(F.col("part") == part).drop("part"), f"part-{part}", self.files)

    def close(self, time_col: str, *after: str) -> None:
        """Add a row that only has a time, these intervals after the last one, so that a stream closes all windows before it."""
        last = self.rows.agg(F.max(time_col).alias("last"))
        columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.rows.drop("part").schema]
        later = sum((F.expr(f"INTERVAL {x}") for x in after), F.col("last"))
        end = last.where("last is not null").select(*columns, "last").withColumn(time_col, later).drop("last")
        self._add(end, "end", 1)

    def _add(self, rows: DataFrame, name: str, files: int) -> None:
        rows.repartition(files).write.parquet(f"{self.inbox}/{name}")

    @property
    def path(self) -> str:
        """What the stream should read."""
        return f"{self.inbox}/*"
