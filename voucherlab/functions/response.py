"""Rendering of the scoring service's JSON response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The response key, spelt as the service has always spelt it.
RESPONSE_KEY = "vocher_amount"

_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal(amount: Column) -> Column:
    """A double as the shortest decimal that reads back to it, never in
    exponent form, with at least one digit after the point (2640.0, 1499.99,
    10000000.0, 0.0001).
    """
    s = amount.cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(s, _SCIENTIFIC, 2), F.regexp_extract(s, _SCIENTIFIC, 3)),
        "0+$",
        "",
    )
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).cast("int")
    int_len = exp + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), int_len), "0")
    big_int = F.substring(padded, 1, int_len)
    big_frac = F.when(F.length(padded) > int_len, padded.substr(int_len + 1, F.lit(400))).otherwise(
        F.lit("0")
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(
        exp >= 0, F.concat(sign, big_int, F.lit("."), big_frac)
    ).otherwise(F.concat(sign, small))
    return F.when(s.rlike(_SCIENTIFIC), expanded).otherwise(s)


def response_body(amount: Column) -> Column:
    """``{"vocher_amount":"A"}`` with A the rendered amount, or empty when null."""
    text = F.coalesce(plain_decimal(amount), F.lit(""))
    return F.to_json(F.struct(text.alias(RESPONSE_KEY)))
