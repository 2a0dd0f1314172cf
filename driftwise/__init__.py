"""driftwise: click-log analytics under concept drift, as Spark DataFrame jobs.

The library profiles raw ad-impression logs, builds calendar, rolling and hashed
features, ranks and re-selects features by information gain, detects drift,
trains incremental trees and ensembles from distributed aggregates, and compares
back-test runs. Every operator is a function from DataFrames to DataFrames; the
``plans`` package wires them into the jobs a data team runs over stored tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
