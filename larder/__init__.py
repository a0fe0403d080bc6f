"""larder: a Spark-native warehouse loader for grocery point-of-sale data.

The package turns raw till lines into a reporting warehouse: JSON and JDBC
ingestion, day-partitioned raw loads, typed staging, star-schema dimensions
with deterministic surrogate keys, an incrementally merged fact, type 2
customer history, declared data-quality checks and a daily sales mart.

Subpackages:

* ``functions`` - column expressions (title case, surrogate keys, casts).
* ``sources``   - readers and writers: JSON seed lines, JDBC, raw appends.
* ``storage``   - the layered warehouse catalog and atomic table publishing.
* ``operators`` - reusable DataFrame operators (latest per key, upsert,
  type 2 history, quality checks, multiset comparison).
* ``plans``     - the grocery models and jobs composed from the operators.
* ``streaming`` - Structured Streaming versions of the loading jobs.
"""

__all__ = ["functions", "sources", "storage", "operators", "plans", "streaming"]
