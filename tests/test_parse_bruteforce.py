"""Timestamp and order-count parsing against plain-Python implementations on
generated texts (all made up for the test): valid layouts, near misses,
impossible dates, odd offsets and stray whitespace."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from voucherlab.functions import clean_order_count, parse_history_time, parse_request_time


def _num(rng, lo, hi, pad_choices=(1, 2)):
    value = rng.randint(lo, hi)
    return str(value).zfill(rng.choice(pad_choices))


def generated_texts(seed: int, n: int = 3000) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        year = rng.choice([_num(rng, 1990, 2030, (4,)), _num(rng, 0, 999, (3,)), "20211", "0000", "0001", "9999"])
        date = f"{year}-{_num(rng, 0, 13)}-{_num(rng, 0, 32)}"
        text = date
        if rng.random() < 0.85:
            sep = rng.choice([" ", "T", " ", "t", "  ", "_"])
            clock = f"{_num(rng, 0, 25)}:{_num(rng, 0, 61)}"
            if rng.random() < 0.8:
                clock += f":{_num(rng, 0, 61)}"
                if rng.random() < 0.3:
                    clock += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 7)))
            text += sep + clock
            if rng.random() < 0.3:
                text += rng.choice(["Z", "z", f"+{_num(rng, 0, 25, (2,))}:{_num(rng, 0, 61, (2,))}",
                                    f"-{_num(rng, 0, 14, (2,))}:00", "+0500", "+05"])
        if rng.random() < 0.1:
            text = rng.choice([" ", "  ", "\t"]) + text + rng.choice(["", " ", "\t"])
        out.append(text)
    return out + ["0001-01-01 23:00+01:00", "0001-01-01 00:30-01:00", "0001-1-1T01:00Z", "", " ", "junk", "2021-02-29 10:15:00", "2020-02-29 10:15:00", "2021-05-03 00:00:00"]


def py_history(text: str):
    t = text.strip(" ")
    m = re.fullmatch(
        r"(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,6}))?)?(Z|[+-]\d{2}:\d{2})?)?",
        t,
        flags=re.ASCII,
    )
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        value = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if off and off.startswith("+") and (int(y), int(mo), int(d)) == (1, 1, 1):
        return None
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        try:
            value -= sign * dt.timedelta(hours=oh, minutes=om)
        except OverflowError:
            return None
    return value


def py_request(text: str):
    if not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", text, flags=re.ASCII):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def test_history_time_matches_python(spark):
    texts = generated_texts(11)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_history_time(F.col("t")).alias("p")).collect()}
    mismatches = [(t, got[i], py_history(t)) for i, t in enumerate(texts) if got[i] != py_history(t)]
    assert not mismatches, mismatches[:5]
    assert sum(v is not None for v in got.values()) > len(texts) // 10


def test_request_time_matches_python(spark):
    texts = generated_texts(12)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p for r in df.select("i", parse_request_time(F.col("t")).alias("p")).collect()}
    mismatches = [(t, got[i], py_request(t)) for i, t in enumerate(texts) if got[i] != py_request(t)]
    assert not mismatches, mismatches[:5]


def py_orders(text):
    if text is None:
        return -1.0
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", t, flags=re.ASCII):
        return -1.0
    value = float(t)
    return value if (value >= 0 or value != value) else -1.0


def test_order_count_matches_python(spark):
    rng = random.Random(13)
    pieces = ["12", "12.0", " 7 ", "", "n/a", "NaN", "nan", "1e2", "1E-1", "-4", "4.5", ".5", "5.", "+3", "1e", "--1", "0x10", "1_000", "inf", "١٢"]
    texts = [rng.choice(pieces) for _ in range(500)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.o for r in df.select("i", clean_order_count(F.col("t")).alias("o")).collect()}
    for i, t in enumerate(texts):
        expected = py_orders(t)
        assert (got[i] != got[i] and expected != expected) or got[i] == expected, (t, got[i], expected)


def test_plain_decimal_matches_python_repr(spark):
    from voucherlab.functions import plain_decimal

    rng = random.Random(17)
    values = [round(rng.uniform(0, 10 ** rng.randint(0, 9)), rng.randint(0, 2)) for _ in range(1500)]
    values += [10.0 ** e for e in range(-6, 16)] + [1.5e-5, 12345678.9, 2640.0, 1499.99, 0.0, -250.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.s for r in df.select("i", plain_decimal(F.col("v")).alias("s")).collect()}

    def expected(v):
        text = format(Decimal(repr(v)), "f")
        return text if "." in text else text + ".0"

    mismatches = [(v, got[i], expected(v)) for i, v in enumerate(values) if got[i] != expected(v) or float(got[i]) != v]
    assert not mismatches, mismatches[:5]
