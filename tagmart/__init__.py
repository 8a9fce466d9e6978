"""tagmart: turn paged JSON job-search feeds into keyed Spark tables and analyse the skill tags they carry.

The library is a set of DataFrame-in, DataFrame-out functions:

* ``tagmart.functions`` - Column helpers (tag splitting, lenient parsing, percentages, UTC dates).
* ``tagmart.sources`` - API page parsing, raw landing, keyed-table storage and the parallel page fetcher.
* ``tagmart.operators`` - deduplication, upsert, data-quality rules and the skill analytics.
* ``tagmart.plans`` - the Bronze, Silver and Gold jobs, and one callable per named query.
* ``tagmart.streaming`` - Structured Streaming versions of the raw-page loads and monitors.
"""

__version__ = "0.1.0"
