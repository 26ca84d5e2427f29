"""Body decoding against a plain-Python decoder on generated bodies (all made
up for the test), including repeated keys, wrong types and malformed text."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from voucherlab.sources.bodies import DEFAULTS, INTEGER_FIELDS, REQUEST_FIELDS, decode_request_bodies

INT64 = (-(2**63), 2**63 - 1)
VALUE_KINDS = [
    lambda r: r.choice(["Peru", "", "Türkiye", "recency_segment", "2021-05-03 00:00:00"]),
    lambda r: r.randint(-50, 50),
    lambda r: r.choice([2**63 - 1, 2**63, -(2**63), -(2**63) - 1, 10**20]),
    lambda r: r.choice([7.5, 1.0, 1e2]),
    lambda r: None,
    lambda r: r.choice([True, False]),
    lambda r: {"a": 1},
    lambda r: [1, 2],
    lambda r: r.choice(["7", " 7 ", "+7", "-7", "x", "7.0", "", " ", "007", "9223372036854775808"]),
]


def make_body(rng: random.Random) -> str | None:
    roll = rng.random()
    if roll < 0.05:
        return rng.choice([None, "", "[]", "{oops", '"text"', "null", "42"])
    pairs = []
    for field in REQUEST_FIELDS:
        if rng.random() < 0.75:
            if rng.random() < 0.8:
                right_kind = VALUE_KINDS[1] if field in INTEGER_FIELDS else VALUE_KINDS[0]
                pairs.append((field, right_kind(rng)))
            else:
                pairs.append((field, rng.choice(VALUE_KINDS)(rng)))
    if rng.random() < 0.3:
        pairs.append(("utm_source", "q" * rng.randint(1, 50)))
    if rng.random() < 0.2 and pairs:
        field, _ = rng.choice(pairs)
        pairs.append((field, rng.choice(VALUE_KINDS)(rng)))
    rng.shuffle(pairs)
    text = "{" + ", ".join(f"{json.dumps(k)}: {json.dumps(v, ensure_ascii=rng.random() < 0.5)}" for k, v in pairs) + "}"
    if rng.random() < 0.05:
        text = text[: rng.randint(1, max(1, len(text) - 1))]
    return text


def py_decode(body):
    invalid = (False,) + (None,) * len(REQUEST_FIELDS)
    if body is None:
        return invalid
    try:
        obj = json.loads(body, object_pairs_hook=dict)
    except ValueError:
        return invalid
    if not isinstance(obj, dict):
        return invalid
    values = []
    for field in REQUEST_FIELDS:
        if field not in obj:
            values.append(DEFAULTS[field])
            continue
        v = obj[field]
        if field in INTEGER_FIELDS:
            if isinstance(v, bool) or v is None:
                return invalid
            if isinstance(v, int):
                number = v
            elif isinstance(v, str) and re.fullmatch(r" *[+-]?[0-9]+ *", v):
                number = int(v.strip(" "))
            else:
                return invalid
            if not INT64[0] <= number <= INT64[1]:
                return invalid
            values.append(number)
        else:
            if not isinstance(v, str):
                return invalid
            values.append(v)
    return (True, *values)


def test_decode_matches_python(spark):
    rng = random.Random(21)
    bodies = [make_body(rng) for _ in range(2000)]
    t0 = dt.datetime(2021, 10, 1)
    df = spark.createDataFrame([(i, t0, b) for i, b in enumerate(bodies)], "request_id bigint, received_at timestamp_ntz, body string")
    got = {r.request_id: (r.valid, *(r[f] for f in REQUEST_FIELDS)) for r in decode_request_bodies(df).collect()}
    mismatches = [(b, got[i], py_decode(b)) for i, b in enumerate(bodies) if got[i] != py_decode(b)]
    assert not mismatches, mismatches[:5]
    valid = sum(g[0] for g in got.values())
    assert 200 < valid < len(bodies) - 200
