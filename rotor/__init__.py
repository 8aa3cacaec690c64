"""Fund rotation analytics on Spark.

Daily fund prices, candidate sheets, listing snapshots and broker replies go in;
indicators, screened universes, per-category targets, rebalancing orders and run
reports come out, as plain ``DataFrame -> DataFrame`` functions that Catalyst can
plan as one job.
"""

__version__ = "0.1.0"
