"""Customer segmentation and voucher selection on Spark.

The library cleans a history of voucher use, puts every record in an order
*frequency* band and a *recency* band, finds the most used voucher amount for
each country and band, publishes those winners as lookup tables and scores
tables or streams of customer requests against them.

Layout:

* ``functions`` - Column expressions: text cleaning, time parsing, banding,
  routing and response rendering.  Pure, no I/O.
* ``sources`` - reading the history, lookups and raw request bodies, and the
  retrying table sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks (segmentation,
  counting, ranking, winner selection, lookup, scoring, profiling, reports).
* ``plans`` - end-to-end jobs and one callable per named query taking
  ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of scoring and aggregation.
* ``learning`` - learned segments and an amount classifier (Spark ML).
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "learning"]
