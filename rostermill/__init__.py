"""rostermill: migrate, normalize and report on workforce data with Spark.

The library reads a legacy HR system (employees, sites, departments) and a
directory-service export, cleans and keys the records, validates them against
the target schema, writes the normalized employee-directory tables, and runs
the reports, audits and batched edits that operate on those tables.

Every operation is a plain DataFrame transformation, so Catalyst plans the
joins, aggregations and shuffles; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
