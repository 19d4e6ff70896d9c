"""wattlens: hourly electricity consumption analytics on Apache Spark.

The library turns raw device exports of hourly kWh readings into a typed readings
table and answers the questions a consumption dashboard asks of it -- headline
figures, hour-of-day profiles, daily totals, two-period comparisons and reports --
for one meter or for every meter of a fleet in a single Spark job.

Every analytic is a lazy DataFrame-to-DataFrame function built from native Spark
SQL expressions, so Catalyst can push filters down, prune columns and combine
partial aggregates before any shuffle.
"""

__version__ = "0.1.0"
