"""The jobs.  Each public job takes ``(spark, source_dir, ...)``.

``source_dir`` holds the input tables as ``<name>.parquet``: the sheets
(``spot_sheet``, ``points_sheet``), the feed (``quote_feed``), the stored
tables (``rate_store``, ``carry_store``) and the correction batch
(``rate_fixes``).  Jobs that write take ``lake_dir``, the root of the lake
they maintain; without it they work in a fresh folder under the session's
shared checkpoint folder.
"""
