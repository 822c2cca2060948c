"""Named jobs.  Each takes a SparkSession and the folder holding the raw
tables, and returns a DataFrame; jobs that store tables write below the
session's checkpoint folder."""
