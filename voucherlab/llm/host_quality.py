"""Quality rules judged per host: a document goes with the rest of a host that mostly fails.

Rule failures are summed up per host. A host with few documents says little about
itself, so its failure rate is drawn towards the rate of all hosts by a beta prior
fitted to their spread. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlab.llm.tables import staged
from voucherlab.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
GAP = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def _window_hash(words: Column, start: Column, length: int) -> Column:
    return F.xxhash64(*[F.get(words, start + k) for k in range(length)])


def with_measures(documents: DataFrame, text_col: str = "text", window: int = 5) -> DataFrame:
    """Add ``MEASURES`` of each text; columns of these names are replaced.

    Words are runs of characters other than ASCII white space; a null text has
    none. ``n_repeat_words`` counts the words in ``window``-word sequences that the
    text holds twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    split = documents.withColumns(
        {
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP)),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)),
        }
    )
    words, lines, hashes, pairs = (F.col(c) for c in ("_words", "_lines", "_hashes", "_pairs"))
    starts = F.when(F.size(words) >= window, F.sequence(F.lit(0), F.size(words) - window)).otherwise(F.array().cast("array<int>"))
    measured = split.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_hashes": F.transform(starts, lambda start: _window_hash(words, start, window)),
        }
    ).drop("_words", "_lines")
    some_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
    placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    measured = measured.withColumn("_pairs", F.when(some_repeat, placed)).drop("_hashes")

    def repeated(pair: Column, k: Column) -> Column:
        same = [F.coalesce(F.get(pairs, k + step)["hash"] == pair["hash"], F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    at = F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["at"]))
    measured = measured.withColumn("_at", at).drop("_pairs")
    covered = F.aggregate(
        "_at",
        F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words")),
        lambda seen, k: F.struct(k.alias("last"), (seen["words"] + F.least(F.lit(window), k - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    measured = measured.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_at")
    return measured.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def host_failure_rates(measured: DataFrame, host_col: str = "source") -> DataFrame:
    """Documents, failures and the shrunken failure rate of each host; null is a host like any other.

    The beta prior has the mean of all hosts' rates and, by the method of moments,
    their variance. Where hosts do not differ, it weighs as much as all documents of
    an average host.
    """
    hosts = measured.groupBy(F.col(host_col).alias("host")).agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = staged(hosts, "host-failures")
    rate = F.col("failed") / F.col("documents")
    spread = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg("documents").alias("size"))
    weight = F.col("mean") * (1 - F.col("mean")) / F.nullif("variance", F.lit(0.0)) - 1
    prior = spread.select(F.struct("mean", F.greatest(F.coalesce(weight, "size"), F.lit(1.0)).alias("weight")).alias("prior"))
    hosts = hosts.withColumn("prior", prior.scalar())
    shrunken = (F.col("failed") + F.col("prior.mean") * F.col("prior.weight")) / (F.col("documents") + F.col("prior.weight"))
    return hosts.select("host", "documents", "failed", shrunken.alias("failure_rate"))


def judge_quality(
    documents: DataFrame, host_col: str = "source", text_col: str = "text", max_failure_rate: float = 0.5, keep: list[str] | None = None
) -> DataFrame:
    """Add ``MEASURES``, ``host_failure_rate`` and ``kept`` to every document.

    A document is kept if it has ten words or more, at most a fifth of them in
    repeated sequences, and comes from a host whose shrunken failure rate is at most
    ``max_failure_rate``. Rows stay as many as they are, repeated ones too; input
    columns with the names of new ones are replaced. The result has the input columns
    in ``keep``, by default all; only these are stored on the way.
    """
    added = [*MEASURES, "host_failure_rate", "kept"]
    keep = [c for c in keep or documents.columns if c not in added]
    rows = documents.select(F.struct(*keep).alias("row"), F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    measured = staged(with_measures(rows).drop("text"), "measured-documents")
    hosts = staged(host_failure_rates(measured, "host"), "host-rates").select(F.col("host").alias("rated"), F.col("failure_rate").alias("host_failure_rate"))
    judged = measured.join(hosts, measured["host"].eqNullSafe(hosts["rated"]), "left")
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("host_failure_rate") <= max_failure_rate))
    return judged.select(*[F.col("row")[c].alias(c) for c in keep], *added)


def host_quality_rules(spark, data_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept, given its own failures and its host's."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return judge_quality(documents, keep=["doc_id"]).select("doc_id", *MEASURES, "kept", "host_failure_rate")
