"""emporia: a Spark-native real-time warehouse for an online shop.

The package turns landed change-capture messages and clickstream logs into
current dimension tables, a wide order fact, clean log tables and traffic
metrics.  Every job is a plain function from DataFrames to a DataFrame built
from Spark's own expressions, so the same code serves a batch backfill and a
Structured Streaming micro-batch.

Layout:

* ``sources``   - readers of landed message tables, change envelopes, CSV/JSON feeds
* ``functions`` - column-level cleansing rules (JSON leaves, times, money, URLs)
* ``operators`` - joins, upserts, routing and aggregations
* ``sinks``     - JSON topics, keyed metric tables, relational metric tables
* ``plans``     - named warehouse jobs taking ``(spark, data_dir)``
* ``streaming`` - the same jobs as resumable streaming queries
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
