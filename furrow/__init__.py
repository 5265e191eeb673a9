"""furrow: supplier sales analytics for a farm-produce buyer, on Spark.

The library types and validates five raw delivery feeds (supplier register,
orders, sales targets, certifications, harvest log), loads them into stored
tables with insert-if-absent and all-or-nothing semantics, and reports each
region's quarterly revenue against its target and its top suppliers.

Every job is an ordinary DataFrame plan: functions take DataFrames (or a
SparkSession and paths) and return DataFrames, so Catalyst can prune columns,
push filters and pick join strategies.
"""

__version__ = "0.1.0"
