"""cadence: music-streaming analytics on Spark.

Turns raw song metadata and app event logs into analytics-ready tables:
star schemas under four load profiles (keyed, warehouse, lake, refresh),
query-first lookup tables, merge and append loads, data-quality gates and
listening analytics.  Every function takes and returns Spark DataFrames;
file I/O lives in ``cadence.sources`` and ``cadence.sinks``.
"""

__version__ = "0.1.0"
