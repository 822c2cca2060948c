"""staylens: hotel booking, occupancy and revenue analytics on Spark DataFrames.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst can prune columns, push filters into the
Parquet scan and choose join strategies.  The sub-packages are:

- ``sources``: typed scans of the raw extracts and the sinks that store curated
  tables, publish marts and register SQL views.
- ``functions``: column expressions shared by operators (label normalization,
  Sunday-start weeks, exact cent splits, safe ratios).
- ``operators``: cleaning, the star schema and nightly fact, KPIs, trends,
  recommendations, forecasts and pricing.
- ``plans``: named jobs that read a folder of tables and compose operators.
- ``streaming``: Structured Streaming jobs over the booking change log.
"""

__version__ = "0.1.0"
