"""Product-review analytics on Spark.

Reads landed review records and raw product metadata lines, profiles and cleans
them, derives banded and scaled features, joins the two sources and produces the
product, store, category, price and helpfulness reports, in batch and as streams.

Layout:

* ``sources``   – readers with explicit schemas, category combining, table writers
* ``functions`` – column expressions (JSON fields, number parsing, bands, time)
* ``operators`` – DataFrame-to-DataFrame steps (cleaning, limits, reports, audits)
* ``plans``     – whole jobs over a data folder: the analytics and feature tables
                  and every report built on them
* ``streaming`` – incremental ingestion, keyed merges and streaming reports
"""

__version__ = "0.1.0"
