"""Named queries: one callable per query taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables ``voucher_history``,
``voucher_requests``, ``request_bodies``, ``frequency_lookup`` and
``recency_lookup`` as Parquet.  Each callable returns a DataFrame; queries
that publish tables write them under the session's workspace (see
``voucherlab.sources.sinks.workspace``) keyed by the input folder, and
return what they read back.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voucherlab.functions.bands import FREQUENT, RECENCY
from voucherlab.functions.cleaning import blank_to_null
from voucherlab.functions.response import response_body
from voucherlab.functions.routing import route_segment
from voucherlab.functions.times import elapsed_days, with_request_time
from voucherlab.operators import approx, arrivals, campaign, monthly, quality, reports, scoring, segmentation
from voucherlab.operators.lookup import filter_segment_key as filter_key
from voucherlab.operators.lookup import resolve_ties as resolve
from voucherlab.plans import jobs
from voucherlab.sources import bodies as body_codec
from voucherlab.sources.sinks import source_key, workspace
from voucherlab.sources.tables import BODY_SCHEMA, file_stamp, read_table, scan_history as scan, stack_lookups, table_path
from voucherlab.streaming import jobs as streams
from voucherlab.streaming.replay import Replay, arrival_parts


# ---------------------------------------------------------------- inputs


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan(spark, table_path(data_dir, "voucher_history"))


def _segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.segment_history(_history(spark, data_dir))


def _long(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.long_segments(_segmented(spark, data_dir))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "voucher_requests")


def _bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_bodies")


def _stacked_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_lookups(
        read_table(spark, data_dir, "frequency_lookup"), read_table(spark, data_dir, "recency_lookup")
    )


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve(_stacked_lookups(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str, rule: str = scoring.BY_ORDERS, keep=None) -> DataFrame:
    return scoring.score(_requests(spark, data_dir), _resolved(spark, data_dir), "requested_at", rule, keep=keep)


def _target(spark: SparkSession, data_dir: str, name: str) -> str:
    return workspace(spark, "tables", source_key(data_dir), name)


# ------------------------------------------------------- scans and sinks


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw history, six columns as stored; fails on a missing or retyped column."""
    return _history(spark, data_dir)


def scan_published_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both stored lookup tables as one table of kind, country, segment and amount."""
    return _stacked_lookups(spark, data_dir)


def publish_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a target table with the stored frequency lookup and read it back."""
    rows = read_table(spark, data_dir, "frequency_lookup")
    return jobs.publish_lookup(rows, _target(spark, data_dir, "published_frequency_lookup"), FREQUENT)


def build_voucher_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish both lookup tables from the history; return them stacked."""
    target = _target(spark, data_dir, "voucher_tables")
    jobs.build_voucher_tables(spark, table_path(data_dir, "voucher_history"), target)
    return jobs.read_published(spark, target)


def publish_scored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score typed requests and write them partitioned by request date; read back."""
    scored = jobs.scored_with_dates(_requests(spark, data_dir), _resolved(spark, data_dir))
    stored = jobs.publish_scored_requests(scored, _target(spark, data_dir, "scored_requests"))
    return stored.select(*scoring.SCORE_COLUMNS, "request_date")


def rebuild_and_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild winners from the history, publish them, score typed requests against them."""
    return jobs.rebuild_and_rescore(
        spark,
        table_path(data_dir, "voucher_history"),
        _requests(spark, data_dir),
        _target(spark, data_dir, "rebuilt_tables"),
    )


def quarantine_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined history rows to two tables; return the quarantined."""
    _, quarantined = jobs.quarantine_history(_history(spark, data_dir), _target(spark, data_dir, "history_split"))
    return quarantined.select(*quality.HISTORY_COLUMNS, "reasons")


# ------------------------------------------------------ per-row functions


def blank_orders_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order-count text and the same with empty text turned into null."""
    return _history(spark, data_dir).select(
        "total_orders", blank_to_null(F.col("total_orders")).alias("total_orders_clean")
    )


def parse_history_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three history time texts with their parsed UTC times."""
    return segmentation.history_times(_history(spark, data_dir))


def clean_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order-count text and the cleaned count (-1.0 for missing or bad)."""
    return segmentation.order_count(_history(spark, data_dir))


def calendar_days_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from the last order to the voucher use, per history row."""
    return segmentation.days_since_last_order(_history(spark, data_dir))


def frequency_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order-count text and its frequency band, per history row."""
    return segmentation.frequency_bands(_history(spark, data_dir))


def recency_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time texts and the recency band, per history row."""
    return segmentation.recency_bands(_history(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history row with country, amount and both bands."""
    return _segmented(spark, data_dir)


def parse_request_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed last order time of each typed request."""
    parsed = with_request_time(_requests(spark, data_dir), "last_order_time")
    return parsed.select("request_id", "last_order_time")


def elapsed_days_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole elapsed days from each request's last order to its request time."""
    parsed = with_request_time(_requests(spark, data_dir), "_last_order_time")
    return parsed.select(
        "request_id", elapsed_days(F.col("requested_at"), F.col("_last_order_time")).alias("elapsed_days")
    )


def route_segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup kind each request's segment name selects."""
    return _requests(spark, data_dir).select(
        "request_id", route_segment(F.col("segment_name")).alias("segment_kind")
    )


def threshold_band_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency band by order count and recency band by elapsed days, per request."""
    return scoring.threshold_bands(_requests(spark, data_dir))


def customer_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often customers move between bands from one request to the next, per country."""
    bands = scoring.threshold_bands(_requests(spark, data_dir), keep=("customer_id", "country_code", "requested_at"))
    return reports.customer_band_transitions(bands)


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both stored lookups to a target of this query's own, empty them, and count the rows before and after."""
    lookups = [read_table(spark, data_dir, name) for name in ("frequency_lookup", "recency_lookup")]
    return jobs.publish_and_reset(spark, *lookups, _target(spark, data_dir, "reset_tables"))


def decode_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON bodies decoded into the six typed request fields, with validity."""
    return body_codec.decode_request_bodies(_bodies(spark, data_dir))


def format_voucher_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's JSON response for each scored typed request."""
    scored = _scored(spark, data_dir)
    return scored.select("request_id", response_body(F.col("voucher_amount")).alias("response"))


# ------------------------------------------- winners, counts and ranks


def filter_segment_key(spark: SparkSession, data_dir: str, country: str = "Mexico", band: int = 14) -> DataFrame:
    """Every stored frequency-lookup amount for one country and band."""
    return filter_key(read_table(spark, data_dir, "frequency_lookup"), country, band)


def count_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per country, frequency band and amount."""
    return segmentation.count_by_band(_segmented(spark, data_dir), FREQUENT)


def count_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows per country, recency band and amount."""
    return segmentation.count_by_band(_segmented(spark, data_dir), RECENCY)


def rank_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts ranked by use within country and frequency band."""
    return segmentation.rank_by_band(count_by_frequency(spark, data_dir), FREQUENT)


def rank_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts ranked by use within country and recency band."""
    return segmentation.rank_by_band(count_by_recency(spark, data_dir), RECENCY)


def top_voucher_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used amount(s) per country and frequency band, ties kept."""
    return segmentation.top_voucher_by_band(_segmented(spark, data_dir), FREQUENT)


def top_voucher_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used amount(s) per country and recency band, ties kept."""
    return segmentation.top_voucher_by_band(_segmented(spark, data_dir), RECENCY)


def joint_segment_top_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most used amount(s) per country and combined band pair, with the count."""
    return segmentation.joint_segment_top_voucher(_segmented(spark, data_dir))


def resolve_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored lookup reduced to one amount per kind, country and segment."""
    return _resolved(spark, data_dir)


# ------------------------------------------------------------- scoring


def lookup_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed lookup amount for each banded request, misses kept."""
    return scoring.lookup_voucher(_requests(spark, data_dir), _resolved(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests scored with frequency banded by order count."""
    return _scored(spark, data_dir, scoring.BY_ORDERS)


def score_requests_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests scored with frequency banded by elapsed days."""
    return _scored(spark, data_dir, scoring.BY_DAYS)


def serve_voucher_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bodies decoded and scored by elapsed days, one JSON response per request."""
    decoded = body_codec.decode_request_bodies(_bodies(spark, data_dir))
    scored = scoring.score(decoded, _resolved(spark, data_dir), "received_at", scoring.BY_DAYS, valid_col="valid")
    responses = scored.select("request_id", "status", response_body(F.col("voucher_amount")).alias("response"))
    return responses.distinct()  # copies of a delivery are equal, and so are their responses


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored requests and amount sums per segment kind and status."""
    return scoring.request_status_summary(_scored(spark, data_dir))


def score_coverage_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested country: how requests were served."""
    return scoring.score_coverage_by_country(_scored(spark, data_dir, keep=["country_code"]))


def scoring_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose result differs between the two frequency banding rules."""
    return scoring.scoring_rule_disagreement(_requests(spark, data_dir), _resolved(spark, data_dir))


# ------------------------------------------------------------- reports


def winner_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clearly the winning amount leads in each country and band."""
    return reports.winner_margin(_long(spark, data_dir))


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country and band pair."""
    return reports.segment_matrix(_segmented(spark, data_dir))


def segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts by country and bands with subtotals and a grand total."""
    return reports.segment_rollup(_segmented(spark, data_dir))


def voucher_stats_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount statistics per kind, country and segment."""
    return reports.voucher_stats_by_band(_long(spark, data_dir))


def voucher_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each amount in each country's history."""
    return reports.voucher_share_by_country(_history(spark, data_dir))


def top_countries_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with the most history rows."""
    return reports.top_countries_by_history(_history(spark, data_dir))


def global_top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used amounts over all countries."""
    return reports.global_top_amounts(_history(spark, data_dir))


def winner_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often history rows used their band's winning amount."""
    return reports.winner_hit_rate(_long(spark, data_dir))


def duplicate_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows stored more than once, with their copy counts."""
    return quality.duplicate_history_rows(_history(spark, data_dir))


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, unparseable and distinct values per history column."""
    return quality.history_quality_report(_history(spark, data_dir))


def validate_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per body validation problem."""
    return body_codec.problem_counts(_bodies(spark, data_dir))


def lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published lookups against winners rebuilt from the history, key by key."""
    published = _resolved(spark, data_dir)
    rebuilt = resolve(segmentation.voucher_winners(_segmented(spark, data_dir)))
    return reports.lookup_drift(published, rebuilt)


def lookup_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tied, null, repeated and malformed keys of the stored lookups."""
    return quality.lookup_table_audit(_stacked_lookups(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names that differ only by case, spaces or Unicode form."""
    return reports.country_name_variants(
        _history(spark, data_dir),
        _requests(spark, data_dir),
        read_table(spark, data_dir, "frequency_lookup"),
        read_table(spark, data_dir, "recency_lookup"),
    )


def unserved_request_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested countries that neither lookup serves."""
    return reports.unserved_request_countries(_requests(spark, data_dir), _stacked_lookups(spark, data_dir))


def requests_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, first and last request time and countries per customer."""
    return reports.requests_per_customer(_requests(spark, data_dir))


def hourly_requests_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests per UTC hour and routed kind."""
    return reports.hourly_requests_by_segment(_requests(spark, data_dir))


def monthly_voucher_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each amount per UTC month of use and country."""
    return reports.monthly_voucher_share(_history(spark, data_dir))


def lookup_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups built after each month of use, kept as dated snapshots, and how each key's amount changed."""
    return jobs.lookup_snapshot_history(
        spark, table_path(data_dir, "voucher_history"), _target(spark, data_dir, "monthly_lookups")
    )


def backtest_monthly_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each month's uses had the amount that lookups of earlier months would have served."""
    counts = jobs.stage(monthly.monthly_counts(_history(spark, data_dir)), _target(spark, data_dir, "monthly_counts"))
    return monthly.backtest(counts)


def release_rebuilt_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilt lookups released country by country, where no fewer requests get a voucher than from the stored ones."""
    target = _target(spark, data_dir, "guarded_lookups")
    jobs.release_lookups(_stacked_lookups(spark, data_dir), target)
    return jobs.release_where_better(spark, table_path(data_dir, "voucher_history"), _requests(spark, data_dir), target)


def tune_band_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band limits that fit the history best, with their hits and those of today's limits."""
    return jobs.tune_band_limits(spark, table_path(data_dir, "voucher_history"), _target(spark, data_dir, "band_limits"))


def maintain_customer_vouchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's latest facts and the vouchers due the day after the last request, kept up to date in two batches."""
    requests, resolved = _requests(spark, data_dir), _resolved(spark, data_dir)
    target = workspace(spark, "campaigns", uuid.uuid4().hex)
    at = F.col("requested_at")
    middle = requests.agg(F.min(at) + (F.max(at) - F.min(at)) / 2).first()[0]
    for batch in (requests.where(at < F.lit(middle)), requests.where(at >= F.lit(middle))):
        jobs.update_customer_vouchers(batch, resolved, target)
    return jobs.read_customer_vouchers(spark, target).select(*campaign.CAMPAIGN)


def request_latency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between request and arrival per hour and delivery, to size the lateness that streams allow."""
    return arrivals.request_latency(_requests(spark, data_dir), read_table(spark, data_dir, "request_deliveries"))


def request_backlog_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests waiting to arrive per hour, to find outages and what the streams must catch up with."""
    return arrivals.request_backlog(_requests(spark, data_dir), read_table(spark, data_dir, "request_deliveries"))


def request_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies delivered more than once."""
    return reports.request_redeliveries(_bodies(spark, data_dir))


# ---------------------------------------------------------- estimates


def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per requested country."""
    return approx.distinct_customers_by_country(_requests(spark, data_dir))


def approx_amount_quantiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated amount quartiles per kind, country and segment."""
    return approx.amount_quantiles_by_band(_long(spark, data_dir))


def approx_order_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quintile boundaries of the cleaned order count per country."""
    return approx.order_count_quantiles(_history(spark, data_dir))


def approx_top_voucher(spark: SparkSession, data_dir: str) -> DataFrame:
    """One most used amount per kind, country and segment with its count."""
    return approx.top_voucher(_long(spark, data_dir))


def sampled_winner_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Winners per kind, country and segment estimated from a row sample."""
    return approx.sampled_winners(_segmented(spark, data_dir), fraction, seed)



# ----------------------------------------------------------- streaming

# Bumped whenever a stream's state layout changes, so old checkpoints are
# never resumed by an incompatible query.
STREAM_LAYOUT = "v7"


def _stream_dirs(spark: SparkSession, data_dir: str, name: str, table: str = "request_bodies") -> tuple[str, str]:
    """Output and checkpoint of a stream over ``table``; a file replaced at the same path starts afresh."""
    base = workspace(spark, "streams", STREAM_LAYOUT, source_key(data_dir, file_stamp(table_path(data_dir, table))), name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def _bodies_path(data_dir: str) -> str:
    return table_path(data_dir, "request_bodies")


def dedupe_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies streamed once per request id, read back from the sink."""
    out, ck = _stream_dirs(spark, data_dir, "dedupe_request_stream")
    with streams.state_on_disk(spark):
        query = streams.dedupe_request_stream(spark, _bodies_path(data_dir), out, ck)
    streams.run_available(query)
    return spark.read.parquet(out).select("request_id", "received_at", "body")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bodies decoded and scored as a stream, one row per request id."""
    out, ck = _stream_dirs(spark, data_dir, "score_request_stream")
    with streams.state_on_disk(spark):
        query = streams.score_request_stream(spark, _bodies_path(data_dir), _resolved(spark, data_dir), out, ck)
    streams.run_available(query)
    return spark.read.parquet(out).select(*scoring.SCORE_COLUMNS)


def stream_history_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts per kind, country, segment and amount over the streamed history."""
    out, ck = _stream_dirs(spark, data_dir, "stream_history_band_counts", "voucher_history")
    streams.run_available(streams.stream_history_band_counts(spark, table_path(data_dir, "voucher_history"), out, ck))
    return spark.read.parquet(out).select("segment_kind", "country_code", "segment", "voucher_amount", "count")


def stream_voucher_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner tables maintained from the streamed history, read back stacked."""
    out, ck = _stream_dirs(spark, data_dir, "stream_voucher_winners", "voucher_history")
    streams.run_available(streams.stream_voucher_winners(spark, table_path(data_dir, "voucher_history"), out, ck))
    return jobs.read_published(spark, out)


def stream_request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of streamed, scored requests per segment kind and status."""
    out, ck = _stream_dirs(spark, data_dir, "stream_request_status_counts")
    with streams.state_on_disk(spark):
        query = streams.stream_request_status_counts(spark, _bodies_path(data_dir), _resolved(spark, data_dir), out, ck)
    streams.run_available(query)
    return spark.read.parquet(out).select("segment_kind", "status", "requests")


def stream_hourly_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requests per arrival hour: hours as the stream closed them, corrected by
    requests that came later, and the hours still open."""
    out, ck = _stream_dirs(spark, data_dir, "stream_hourly_request_counts")
    streams.run_available(streams.stream_hourly_request_counts(spark, _bodies_path(data_dir), out, ck))
    written = spark.read.parquet(out).select("window_start", "requests")
    return streams.with_late_requests(written, streams.counts_received(_bodies(spark, data_dir)))


def _replay(spark: SparkSession, data_dir: str, name: str, parts: int) -> tuple[Replay, str]:
    """The request bodies in ``parts`` parts by arrival, and a new folder for what a stream makes of them."""
    folder = workspace(spark, "replays", name, uuid.uuid4().hex)
    return Replay(arrival_parts(spark, _bodies_path(data_dir), BODY_SCHEMA, parts), folder), folder


def stream_late_request_drop(spark: SparkSession, data_dir: str, lateness: str = "1 hour", parts: int = 8) -> DataFrame:
    """Requests per arrival hour counted by a stream that drops rows later than ``lateness``, and those it dropped.

    The table is replayed by arrival in ``parts`` runs of the stream, since a run settles which
    times are too late for the next. More runs drop more of the late rows.
    """
    replay, folder = _replay(spark, data_dir, "late-requests", parts)
    out, ck = os.path.join(folder, "output"), os.path.join(folder, "checkpoint")
    for part in range(parts):
        replay.hand_over(part)
        if part == parts - 1:
            replay.close("received_at", lateness, "2 HOURS")
        with streams.state_parts(spark, replay.files):
            query = streams.stream_hourly_request_counts(spark, replay.path, out, ck, lateness, max_files=replay.files + 1)
        streams.run_available(query)
    counted = spark.read.parquet(out).select("window_start", F.col("requests").alias("counted"))
    both = streams.counts_received(_bodies(spark, data_dir)).join(counted, "window_start", "left")
    counted = F.coalesce("counted", F.lit(0))
    return both.select("window_start", counted.alias("requests"), (F.col("requests") - counted).alias("dropped"))


def stream_quarantine_bad_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid bodies routed by the stream to the quarantine table, with reasons."""
    base, ck = _stream_dirs(spark, data_dir, "stream_quarantine_bad_bodies")
    quarantine, scored = os.path.join(base, "quarantine"), os.path.join(base, "scored")
    with streams.state_on_disk(spark):
        query = streams.stream_quarantine_bad_bodies(
            spark, _bodies_path(data_dir), _resolved(spark, data_dir), quarantine, scored, ck
        )
    streams.run_available(query)
    return streams.read_batches(spark, quarantine).select("request_id", "received_at", "body", "reason")


def stream_rescore_on_republish(spark: SparkSession, data_dir: str, parts: int = 4) -> DataFrame:
    """Streamed requests scored against the lookups in force at each batch.

    The stored lookups are released first; after half of the requests, those
    rebuilt from the history take their place.
    """
    replay, folder = _replay(spark, data_dir, "rescored-requests", parts)
    lookups, out, ck = (os.path.join(folder, name) for name in ("lookups", "scored", "checkpoint"))

    def run(*batches: int) -> None:
        replay.hand_over(*batches)
        with streams.state_on_disk(spark), streams.state_parts(spark, replay.files):
            query = streams.stream_rescore_on_republish(spark, replay.path, lookups, out, ck, max_files=replay.files)
        streams.run_available(query)

    jobs.release_lookups(_stacked_lookups(spark, data_dir), lookups)
    run(*range(parts // 2))
    jobs.build_voucher_tables(spark, table_path(data_dir, "voucher_history"), lookups)
    run(*range(parts // 2, parts))
    return streams.read_batches(spark, out)


# ------------------------------------------------------------ learning
