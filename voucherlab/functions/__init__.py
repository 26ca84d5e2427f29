"""Column expressions used throughout the library (no I/O)."""

from voucherlab.functions.bands import (
    FREQUENCY_BANDS,
    FREQUENT,
    RECENCY,
    RECENCY_BANDS,
    SEGMENT_KINDS,
    history_frequency_band,
    history_recency_band,
    is_valid_label,
    threshold_band,
)
from voucherlab.functions.cleaning import (
    blank_to_null,
    clean_order_count,
    is_whole_count,
    parse_decimal_text,
)
from voucherlab.functions.response import RESPONSE_KEY, plain_decimal, response_body
from voucherlab.functions.routing import route_segment
from voucherlab.functions.times import (
    as_utc_ntz,
    calendar_days,
    elapsed_days,
    instant_to_ntz,
    micros_between,
    ntz_to_instant,
    parse_history_time,
    parse_request_time,
    with_history_times,
    with_request_time,
)

__all__ = [
    "FREQUENCY_BANDS",
    "FREQUENT",
    "RECENCY",
    "RECENCY_BANDS",
    "RESPONSE_KEY",
    "SEGMENT_KINDS",
    "as_utc_ntz",
    "blank_to_null",
    "calendar_days",
    "clean_order_count",
    "elapsed_days",
    "history_frequency_band",
    "history_recency_band",
    "instant_to_ntz",
    "micros_between",
    "ntz_to_instant",
    "is_valid_label",
    "is_whole_count",
    "parse_decimal_text",
    "parse_history_time",
    "parse_request_time",
    "plain_decimal",
    "response_body",
    "route_segment",
    "threshold_band",
    "with_history_times",
    "with_request_time",
]
