"""Waiting requests per hour against counting at every instant."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from voucherlab.operators.arrivals import request_backlog

REQUESTS = "request_id long, requested_at timestamp_ntz"
DELIVERIES = "delivery_id long, request_id long, received_at timestamp_ntz"
HOUR = timedelta(hours=1)


def _hour(at: datetime) -> datetime:
    return at.replace(minute=0, second=0, microsecond=0)


def _expected(requests, deliveries):
    first = {}
    for _, key, at in deliveries:
        if key is not None and at is not None:
            first[key] = min(at, first.get(key, at))
    pairs = [(made, first.get(key)) for key, made in requests]
    waits = [(made, arrived) for made, arrived in pairs if made and arrived and arrived > made]

    def waiting(at):
        return sum(made <= at < arrived for made, arrived in waits)

    out = set()
    for start in {_hour(at) for pair in pairs for at in pair if at}:
        made, arrived = ([p for p in pairs if p[k] and _hour(p[k]) == start] for k in (0, 1))
        instants = [start, *(at for pair in waits for at in pair if _hour(at) == start)]
        last = start + HOUR - timedelta(microseconds=1)
        out.add((start, len(made), sum(p[1] is None for p in made), len(arrived), max(map(waiting, instants)), waiting(last)))
    return out


@pytest.fixture
def tables():
    rng, start = random.Random(6), datetime(1969, 12, 31, 22)
    times = [start + timedelta(microseconds=rng.choice([0, 1, 999_999, 1_000_000, 3_599_999_999, rng.randrange(6 * 3_600_000_000)])) + rng.randrange(3) * HOUR for _ in range(60)]
    requests = [(rng.choice([None, *range(80)]), rng.choice([None, *times])) for _ in range(150)]
    deliveries = [(k, rng.choice([None, *range(100)]), rng.choice([None, *times])) for k in range(120)]
    return requests, deliveries


def test_backlog_equals_counting_at_every_instant(spark, tables):
    requests, deliveries = tables
    found = request_backlog(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(deliveries, DELIVERIES)).collect()
    expected = _expected(requests, deliveries)
    assert len(found) == len(expected)
    assert {(r.window_start.replace(tzinfo=None), *r[1:]) for r in found} == expected


def test_no_requests(spark):
    assert request_backlog(spark.createDataFrame([], REQUESTS), spark.createDataFrame([(1, 1, datetime(2024, 1, 1))], DELIVERIES)).count() == 0


def test_requests_and_deliveries_are_read_once(spark, tables):
    requests, deliveries = tables
    found = request_backlog(spark.createDataFrame(requests, REQUESTS), spark.createDataFrame(deliveries, DELIVERIES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2
    assert [plan.count(f"hashpartitioning({key}#") for key in ("at", "second", "hour")] == [1, 1, 1]
