"""The names that fail most often in any period, from a small summary per batch time.

A summary leaves out the names that make up at most a share ``LEFT_OUT`` of its records. Over
any set of summaries a name's count is then too low by at most that share of all their
records, and never too high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sizing import broadcast_if_small
from tidemark.operators.reports import quarantine_payload_rows

#: A summary holds fewer than 1 / LEFT_OUT = 4000 names, however large its batch.
LEFT_OUT = 0.00025
#: Names of at least this share of a period's records are always reported, those below half of it never.
SUPPORT = 0.001


def name_summaries(quarantine: DataFrame, rule_name: str = "name_format") -> DataFrame:
    """Per ``quarantine_timestamp``: ``records`` of the rule and its frequent ``names`` with their counts.

    Repeated records count each time, and names are compared exactly.
    """
    rows = quarantine_payload_rows(quarantine.filter(F.col("rule_name") == rule_name))
    counts = rows.groupBy("quarantine_timestamp", "name").agg(F.count("*").alias("count"))
    totals = broadcast_if_small(counts.groupBy("quarantine_timestamp").agg(F.sum("count").alias("records")))
    frequent = F.when(F.col("count") > F.col("records") * LEFT_OUT, F.struct("name", "count"))
    # collect_list skips nulls, so a summary without frequent names keeps its total.
    return counts.join(totals, "quarantine_timestamp").groupBy("quarantine_timestamp", "records").agg(F.collect_list(frequent).alias("names"))


def frequent_names(summaries: DataFrame, *period: str) -> DataFrame:
    """Names that fail most often over all ``summaries``, or over those of each ``period`` (columns).

    ``count_estimate`` is at most ``LEFT_OUT`` of the period's records below the true count. To
    ask for a period of your own, filter the summaries by ``quarantine_timestamp`` first.
    """
    if not period:
        return frequent_names(summaries.withColumn("period", F.lit(1)), "period").drop("period")
    totals = broadcast_if_small(summaries.groupBy(*period).agg(F.sum("records").alias("records")))
    counts = summaries.select(*period, F.inline("names")).groupBy(*period, "name").agg(F.sum("count").alias("count_estimate"))
    # Names at SUPPORT are estimated at 0.75 of it or more, names below half of it never above their count.
    least = F.col("records") * (SUPPORT - LEFT_OUT)
    return counts.join(totals, list(period)).filter(F.col("count_estimate") >= least).select(*period, "name", "count_estimate")


def trailing_periods(summaries: DataFrame, days: int = 28) -> DataFrame:
    """``summaries`` once for each ``day`` whose last ``days`` days hold them; days (UTC) without records are left out."""
    own_day = F.date_from_unix_date(F.floor(F.unix_seconds("quarantine_timestamp") / 86400).cast("int"))
    dated = summaries.withColumn("own_day", own_day)
    days_with_records = dated.select(F.col("own_day").alias("day")).distinct()
    return dated.withColumn("day", F.explode(F.sequence("own_day", F.date_add("own_day", days - 1)))).drop("own_day").join(days_with_records, "day", "left_semi")
