"""starforge: star-schema ETL and analytics on Spark.

Raw event logs, song catalogues, arrival records, temperatures, demographics and
code-label files become fact, dimension and lookup tables, loaded by replace,
append, insert-ignore, upsert, incremental stream or backfill, then profiled and
checked.  Everything is a DataFrame transform that Catalyst plans; nothing is
collected to the driver.
"""

__all__ = ["session", "tables", "functions", "sources", "operators", "plans", "streaming"]
