"""fxlake: a Spark-native research lake for daily foreign-exchange data.

The package turns vendor sheets and quote feeds into keyed Parquet tables
(``exchange_rate``, ``fx_carry``, ``fx_return``), computes annualised carry and
spot/carry/total returns on a shared observation calendar, tags IMM settlement
dates, and applies corrections through repeatable upserts.  Every job is a
lazy DataFrame plan built from built-in Spark expressions.

Layout:

* ``functions`` -- column expressions (date parsing, quote conventions,
  carry and return formulas, IMM dates).
* ``operators`` -- DataFrame-to-DataFrame transforms (filters, reshaping,
  key resolution, calendars, merges, statistics).
* ``sources`` -- readers and writers: wide sheets, the quote feed, stored
  tables, and the keyed upsert sink.
* ``plans`` -- the jobs, each taking ``(spark, source_dir, ...)``.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
