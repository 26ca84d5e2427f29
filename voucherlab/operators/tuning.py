"""Find the band limits under which most past uses had their band's most used amount.

1. Uses are counted per kind, country, amount and whole-numbered measure. What follows
   depends on the number of such counts, not on the length of the history.
2. For every value at which a band may begin, ``band_hits`` lets the band grow value by
   value and notes its hits. Tasks share the values and the countries.
3. ``best_limits`` joins bands end to end. Of all rows of bands that cover the measures
   up to some value, only the best one is kept, so each join reads every band once.

The work grows with the square of the number of different values of a measure.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voucherlab.functions.bands import FREQUENCY_BANDS, FREQUENT, RECENCY, RECENCY_BANDS, threshold_band
from voucherlab.operators.segmentation import KIND, with_measures

END = 2_147_483_647
BANDS = {FREQUENT: FREQUENCY_BANDS, RECENCY: RECENCY_BANDS}
GAINS = f"{KIND} string, first int, value int, gain long"
CELLS = 1_000_000
SHARES = 16


def measured_uses(history: DataFrame) -> DataFrame:
    """History rows per kind, country, amount and ``value``: the order count, or the days since the last order.

    Values are rounded down, and those beyond every possible limit are made equal. Rows
    whose measure is missing or negative are left out.
    """
    measures = with_measures(history, "country_code", "voucher_amount")
    kinds = F.array(*[F.struct(F.lit(k).alias(KIND), F.col(m).cast("double").alias("measure")) for k, m in ((FREQUENT, "_orders"), (RECENCY, "_days"))])
    rows = measures.select("country_code", "voucher_amount", F.explode(kinds).alias("m")).where("m.measure >= 0")
    value = F.when(F.col("m.measure") >= END - 1, END - 1).otherwise(F.floor("m.measure")).cast("int")  # NaN is above all numbers
    return rows.groupBy(f"m.{KIND}", "country_code", "voucher_amount", value.alias("value")).agg(F.count("*").alias("uses"))


def _gains(cells: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
    """How many hits a band that begins at each of ``starts`` gains from each further value."""
    cells = cells.assign(country=cells.groupby("country_code", dropna=False).ngroup()).sort_values(["country", "value"])
    by_amount = cells.groupby(["country", "amount"], dropna=False)
    country, amount, value, uses = (x.to_numpy() for x in (cells["country"], by_amount.ngroup(), cells["value"], cells["uses"]))
    running = by_amount["uses"].cumsum().to_numpy()
    values, place = np.unique(value, return_inverse=True)
    above = country * (uses.sum() + 1)  # keeps the countries apart in one running maximum
    found = [np.empty((3, 0), np.int64)]
    for start in starts["value"]:
        inside = value >= start
        before = np.zeros(amount.max(initial=-1) + 1, np.int64)
        np.add.at(before, amount[~inside], uses[~inside])
        most = np.maximum.accumulate(running[inside] - before[amount[inside]] + above[inside]) - above[inside]
        same = np.diff(country[inside], prepend=-1) == 0
        gain = np.zeros(len(values), np.int64)
        np.add.at(gain, place[inside], most - np.where(same, np.roll(most, 1), 0))
        later = values >= start
        found.append(np.stack([np.full(later.sum(), start), values[later], gain[later]]))
    first, value, gain = np.concatenate(found, axis=1)
    kind = np.full(len(first), starts[KIND].iloc[0] if len(starts) else None, object)
    return pd.DataFrame({KIND: kind, "first": first, "value": value, "gain": gain})


def band_hits(uses: DataFrame) -> DataFrame:
    """Hits of every band that may be of use: from ``first`` up to ``until``, exclusive.

    A band's hits are, summed over countries, the uses of its most used amount.
    ``uses`` comes from ``measured_uses`` and should be stored, as it is read three times.
    """
    groups = uses.count() // CELLS + 1
    starts = uses.select(KIND, "value").union(uses.select(KIND, F.lit(0))).distinct()
    starts = starts.withColumns({"share": F.pmod(F.hash("value"), F.lit(SHARES)), "countries": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    cells = uses.select(
        KIND, "country_code", F.col("voucher_amount").cast("string").alias("amount"), "value", "uses",
        F.pmod(F.hash("country_code"), F.lit(groups)).alias("countries"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"),
    )
    keys = [KIND, "countries", "share"]
    gains = cells.groupBy(*keys).cogroup(starts.groupBy(*keys)).applyInPandas(_gains, GAINS)
    gains = gains.groupBy(KIND, "first", "value").agg(F.sum("gain").alias("gain"))
    growing = Window.partitionBy(KIND, "first").orderBy("value")
    until = F.coalesce(F.lead("value").over(growing), F.lit(END))
    return gains.select(KIND, "first", until.alias("until"), F.sum("gain").over(growing).alias("hits"))


def best_limits(bands: DataFrame) -> DataFrame:
    """Per kind, limits that reach the most hits, ``best_hits``; as many as today's limits, the first being 0.

    ``bands`` comes from ``band_hits`` and should be stored, as it is read once for each limit.
    """
    wanted = F.create_map(*[F.lit(x) for kind, limits in BANDS.items() for x in (kind, len(limits))])[F.col(KIND)]
    rows = bands.where("first = 0").select(KIND, "until", "hits", F.array(F.lit(0)).alias("limits"))
    whole = [rows]
    for _ in range(max(map(len, BANDS.values())) - 1):
        longer = rows.withColumnsRenamed({"until": "first", "hits": "hits_before"}).join(bands, [KIND, "first"])
        best = F.max(F.struct((F.col("hits_before") + F.col("hits")).alias("hits"), F.array_append("limits", F.col("first")).alias("limits")))
        rows = longer.groupBy(KIND, "until").agg(best.alias("best")).select(KIND, "until", "best.*")
        whole.append(rows)
    found = whole[0]
    for rows in whole[1:]:
        found = found.union(rows)
    found = found.where((F.col("until") == END) & (F.size("limits") <= wanted))
    best = found.groupBy(KIND).agg(F.max(F.struct("hits", "limits")).alias("best"))
    return best.select(KIND, F.col("best.hits").alias("best_hits"), "best.limits")


def compare_limits(uses: DataFrame, best: DataFrame) -> DataFrame:
    """The best limits of each kind beside the hits of today's.

    Where the uses have fewer different values than there are limits, unused numbers fill up the list.
    """
    kinds = uses.sparkSession.createDataFrame([(kind, len(limits)) for kind, limits in BANDS.items()], f"{KIND} string, wanted int")
    band = F.when(F.col(KIND) == FREQUENT, threshold_band(F.col("value"), FREQUENCY_BANDS)).otherwise(threshold_band(F.col("value"), RECENCY_BANDS))
    counts = uses.groupBy(KIND, "country_code", band.alias("band"), "voucher_amount").agg(F.sum("uses").alias("uses"))
    present = counts.groupBy(KIND, "country_code", "band").agg(F.sum("uses").alias("uses"), F.max("uses").alias("hits"))
    present = present.groupBy(KIND).agg(F.sum("uses").alias("uses"), F.sum("hits").alias("present_hits"))
    rows = kinds.join(present, KIND, "left").join(best, KIND, "left").fillna(0, ["uses", "present_hits", "best_hits"])
    limits = F.coalesce("limits", F.array().cast("array<int>"))
    spare = F.slice(F.array_except(F.sequence(F.lit(0), F.col("wanted")), limits), F.lit(1), F.col("wanted") - F.size(limits))
    return rows.select(KIND, F.sort_array(F.concat(limits, spare)).alias("limits"), "uses", "present_hits", "best_hits")
