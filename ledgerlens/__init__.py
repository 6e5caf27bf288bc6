"""ledgerlens: quality gates, versioned snapshots and a demand model for retail transaction logs, on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``   read the landed tables, zip archives of exported workbooks and the version catalog;
* ``functions`` column expressions shared by every job (segments, missing values, UTC labelling, month keys);
* ``operators`` the building blocks: normalisation, quality checks, profiles, ordered splits, the
  least-squares demand model, fingerprints and snapshots;
* ``plans``     whole jobs composed from the operators (quality report, ingestion, training, validation);
* ``streaming`` Structured Streaming versions of ingestion, scoring and monitoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
