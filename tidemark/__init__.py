"""Data quality and change history for keyed tables on Apache Spark.

Row rules, quarantine, gated loads, change feed, SCD Type 2 history, operation
log, replica replay and health reports, as DataFrame operators and jobs.
"""
