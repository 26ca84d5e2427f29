"""Delete runs of lines that occurred earlier in the corpus.

Lines are hashed, and winnowing selects the smallest hash of every window as a
fingerprint: two documents that share a window share a fingerprint in it. A window
is ``run`` lines, or fewer that hold many words together. Where a fingerprint occurs
again, the match is extended both ways by comparing the windows around it. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.llm.tables import staged
from voucherlab.sources.tables import table_path

WORDS = r"[^\x20\x09-\x0D]+"


def _line_numbers(lines: Column) -> Column:
    """Numbers of the lines that have a word."""
    numbered = F.transform(lines, lambda line, k: F.when(line.rlike(WORDS), k))
    return F.array_compact(numbered)


def _fingerprints(documents: DataFrame, run: int, long_line: int) -> DataFrame:
    """A row for each selected line: its hash, and the windows around it as start, length and hash."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORDS))
    hashed = documents.select("id", "copy", F.transform(lines, lambda line, k: F.struct(F.xxhash64(line).alias("hash"), k.alias("at"), F.regexp_count(line, F.lit(WORDS)).alias("words"))).alias("lines"))
    lines, n = F.col("lines"), F.size("lines")

    def is_run(start: Column, length: int) -> Column:
        inside = (start >= 0) & (start + length <= n)
        if length == run:
            return inside
        return inside & (sum(F.get(lines, start + k)["words"] for k in range(length)) >= long_line)

    def minima(length: int) -> Column:
        starts = F.filter(F.transform(lines, lambda line: line["at"]), lambda s: is_run(s, length))
        return F.transform(starts, lambda s: F.array_min(F.slice(lines, s + 1, F.lit(length))))

    selected = F.array_distinct(F.concat(*[minima(length) for length in range(1, run + 1)]))
    rows = hashed.select("id", "copy", "lines", F.explode(selected).alias("line"))

    def window(start: Column, length: int) -> Column:
        content = F.xxhash64(F.lit(length), *[F.get(lines, start + k)["hash"] for k in range(length)])
        return F.when(is_run(start, length), F.struct(start.alias("start"), F.lit(length).alias("length"), content.alias("content")))

    around = [window(F.col("line.at") - back, length) for length in range(1, run + 1) for back in range(length)]
    return rows.select("id", "copy", F.col("line.hash").alias("hash"), F.array_compact(F.array(*around)).alias("windows"))


def remove_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3, long_line: int = 40) -> DataFrame:
    """Delete later copies of line runs from every text.

    A run is ``run`` consecutive lines, or fewer that hold ``long_line`` words or more
    together; lines without a word are passed over. The first copy stays, in the order
    of keys and lines; all lines of any later copy go, whichever document holds it.

    A shorter line that repeats without its neighbours stays, however many documents
    share it: headings, greetings and list items are often the same in texts that were
    written independently, and the text around them needs them.

    Returns all rows and columns with the text replaced, and ``n_lines`` (lines with
    a word) and ``n_removed`` added; columns of these names are replaced. A null text
    stays null. Rows that repeat key and text count as one document; a null key comes
    first.
    """
    others = [c for c in documents.columns if c not in (text_col, "n_lines", "n_removed")]
    keyed = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"), F.struct(*others).alias("others"))
    prints = staged(_fingerprints(keyed.drop("others").where("text is not null"), run, long_line).distinct(), "line-fingerprints")
    repeated = prints.groupBy("hash").agg(F.count("*").alias("found")).where("found > 1").select("hash")
    windows = prints.join(repeated, "hash").select("id", "copy", F.explode("windows").alias("w")).select("id", "copy", "w.*").distinct()
    windows = staged(windows, "line-windows")
    place = F.struct("id", "copy", "start")
    first = windows.groupBy("content").agg(F.min(place).alias("first"), F.count("*").alias("found")).where("found > 1").drop("found")
    later = windows.join(first, "content").where(~place.eqNullSafe(F.col("first")))
    removed = later.select("id", "copy", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("line")).groupBy("id", "copy")
    removed = removed.agg(F.collect_set("line").alias("removed"))

    same = keyed["id"].eqNullSafe(removed["id"]) & (keyed["copy"] == removed["copy"])
    marked = keyed.join(removed, same, "left").select("others", "text", "removed")
    marked = marked.withColumn("lines", F.split("text", "\n"))
    marked = marked.withColumn("numbers", _line_numbers(F.col("lines")))
    gone = F.transform("removed", lambda k: F.get(F.col("numbers"), k))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), gone)
    text = F.array_join(F.transform(left, lambda k: F.get(F.col("lines"), k)), "\n")
    counts = {"n_lines": F.coalesce(F.size("numbers"), F.lit(0)), "n_removed": F.coalesce(F.size("removed"), F.lit(0))}
    columns = {c: F.col("others")[c] for c in others} | {text_col: F.when(F.col("removed").isNull(), F.col("text")).otherwise(text)}
    names = [c for c in documents.columns if c in columns]
    return marked.select(*[columns[c].alias(c) for c in names], *[n.cast("long").alias(c) for c, n in counts.items()])


def repeated_line_runs(spark, data_dir: str) -> DataFrame:
    """Every document without the line runs that occurred earlier in the corpus."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_lines(documents)
