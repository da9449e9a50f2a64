"""Spark-native analytics for day-ahead electricity prices.

The package turns stored and landed prices per bidding zone into cross-border
spread signals and per-zone price statistics.  Every job is a DataFrame plan:

* ``sources``   - table readers with explicit schemas, feed normalisation and
                  insert-if-absent writers.
* ``functions`` - column expressions and window helpers shared by operators.
* ``operators`` - pure ``DataFrame -> DataFrame`` building blocks.
* ``plans``     - end-to-end jobs that read a table folder and return a result.
* ``streaming`` - Structured Streaming jobs over the landed feed.
"""

__all__ = ["config", "schemas"]
