"""Per-batch data-quality profiling: counts, gate, per-rule statistics and samples.

Every statistic is computed for all batches at once with partial (map-side)
aggregation, so the shuffle carries one small row per batch and partition, not
the rows themselves.  Samples and top-k lists are ranked with ``row_number``
filters, which Spark trims per partition (``WindowGroupLimit``) before the
shuffle, so a huge batch never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import batch_time
from tidemark.functions.rules import DEFAULT_RULES, Rule, bad_row, error_count
from tidemark.operators.validate import real_batches, valid_rows

DEFAULT_THRESHOLD = 0.10
SAMPLE_SIZE = 20
PARTIAL_SIZE = 5
TOP_VALUES = 5


def rate(bad: Column, total: Column) -> Column:
    """Bad over total, 0.0 for an empty batch."""
    return F.coalesce(F.try_divide(bad.cast("double"), total.cast("double")), F.lit(0.0))


def batch_counts(landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Total, valid and quarantined rows per real batch (rows, not errors)."""
    bad = bad_row(rules)
    return (
        real_batches(landing)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(~bad).alias("valid_rows"))
        .select(
            "batch_id",
            "total_rows",
            "valid_rows",
            (F.col("total_rows") - F.col("valid_rows")).alias("quarantined_rows"),
        )
    )


def quarantine_gate(
    landing: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Per real batch: share of bad rows and whether it is strictly above the threshold."""
    counts = batch_counts(landing, rules)
    r = rate(F.col("quarantined_rows"), F.col("total_rows"))
    return counts.select("batch_id", r.alias("quarantine_rate"), (r > F.lit(threshold)).alias("rejected"))


def _rule_table(per_batch: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Turn one wide row per batch (``n``, ``f0``..``fk``) into one row per batch and rule."""
    structs = [
        F.struct(
            F.lit(i).alias("rule_pos"),
            F.lit(r.name).alias("rule_name"),
            F.lit(r.column).alias("column_name"),
            F.col("n").alias("element_count"),
            F.col(f"f{i}").alias("unexpected_count"),
        )
        for i, r in enumerate(rules)
    ]
    return per_batch.select("batch_id", F.inline(F.array(*structs)))


def rule_failure_stats(landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Per real batch and rule (fired or not): checked rows, failures and percentage."""
    per_batch = (
        real_batches(landing)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(r.failed()).alias(f"f{i}") for i, r in enumerate(rules)],
        )
    )
    pct = F.coalesce(
        F.bround(F.try_divide(F.col("unexpected_count") * F.lit(100.0), F.col("element_count")), 4),
        F.lit(0.0),
    )
    return _rule_table(per_batch, rules).select(
        "batch_id",
        "rule_name",
        "column_name",
        "element_count",
        "unexpected_count",
        pct.alias("unexpected_percent"),
        "rule_pos",
    )


def failing_values(landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """``batch_id, rule_name, value``: one row per failing (row, rule), value as text."""
    pairs = [
        F.when(r.failed(), F.struct(F.lit(r.name).alias("rule_name"), F.col(r.column).cast("string").alias("value")))
        for r in rules
    ]
    return (
        real_batches(landing)
        .filter(bad_row(rules))
        .select("batch_id", F.inline(F.array_compact(F.array(*pairs))))
    )


def failing_value_sample(
    landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Up to ``size`` failing values per batch and rule, repeats and nulls kept.

    The chosen values are the first by value (nulls first), a deterministic pick.
    """
    w = Window.partitionBy("batch_id", "rule_name").orderBy(F.col("value").asc_nulls_first())
    return (
        failing_values(landing, rules)
        .withColumn("pos", F.row_number().over(w))
        .filter(F.col("pos") <= size)
    )


def top_failing_values(
    landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, k: int = TOP_VALUES
) -> DataFrame:
    """The ``k`` most frequent failing values per batch and rule, null counted as a value."""
    counts = failing_values(landing, rules).groupBy("batch_id", "rule_name", "value").agg(
        F.count(F.lit(1)).alias("count")
    )
    w = Window.partitionBy("batch_id", "rule_name").orderBy(
        F.col("count").desc(), F.col("value").asc_nulls_first()
    )
    return counts.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= k)


def rule_report(landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One profiling record per real batch and rule.

    Combines the statistics with a bounded sample of failing values, the most
    frequent failing values and a SQL predicate that finds the failing rows.
    All three inputs hold at most one small row per batch and rule.
    """
    stats = rule_failure_stats(landing, rules)
    sample = (
        failing_value_sample(landing, rules)
        .groupBy("batch_id", "rule_name")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("s"))
        .select("batch_id", "rule_name", F.transform("s", lambda x: x["value"]).alias("unexpected_list"))
    )
    top = (
        top_failing_values(landing, rules)
        .groupBy("batch_id", "rule_name")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "value", "count"))).alias("t"))
        .select(
            "batch_id",
            "rule_name",
            F.transform("t", lambda x: F.struct(x["value"].alias("value"), x["count"].alias("count"))).alias(
                "partial_unexpected_counts"
            ),
        )
    )
    query_text = F.create_map(
        *[x for r in rules for x in (F.lit(r.name), F.lit(r.where_clause()))]
    )
    empty_list = F.array().cast("array<string>")
    empty_counts = F.array().cast("array<struct<value:string,count:bigint>>")
    return (
        stats.join(sample, ["batch_id", "rule_name"], "left")
        .join(top, ["batch_id", "rule_name"], "left")
        .select(
            "batch_id",
            F.col("rule_name").alias("check"),
            F.col("column_name").alias("column"),
            "element_count",
            "unexpected_count",
            "unexpected_percent",
            F.slice(F.coalesce("unexpected_list", empty_list), 1, PARTIAL_SIZE).alias("partial_unexpected_list"),
            F.coalesce("partial_unexpected_counts", empty_counts).alias("partial_unexpected_counts"),
            F.coalesce("unexpected_list", empty_list).alias("unexpected_list"),
            query_text[F.col("rule_name")].alias("unexpected_index_query"),
        )
    )


def repeated_ids(
    landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, key: str = "id"
) -> DataFrame:
    """Per real batch, ids delivered by two or more valid rows, with their copy count."""
    return (
        valid_rows(real_batches(landing), rules)
        .filter(F.col(key).isNotNull())
        .groupBy("batch_id", key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def duplicate_keys_in_batch(
    landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, key: str = "id"
) -> DataFrame:
    """Repeated ids per batch with the number of distinct row images among their copies."""
    rest = [c for c in ("name", "age", "batch_ts") if c in landing.columns and c != key]
    per_image = (
        valid_rows(real_batches(landing), rules)
        .filter(F.col(key).isNotNull())
        .groupBy("batch_id", key, *rest)
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_image.groupBy("batch_id", key)
        .agg(F.sum("c").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("copies") > 1)
    )


def batch_quality_trend(
    landing: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rules: Sequence[Rule] = DEFAULT_RULES,
    key: str = "id",
) -> DataFrame:
    """One line per real batch: size, bad rows, errors, rate, repeated ids, verdict.

    Rows are first counted per batch and key (map-side combined), and every
    per-batch figure, repeated keys included, is summed from those counts.  The
    counts are numbers only, so they are hashed; a text among them, such as the
    load type, would have all rows sorted first.
    """
    real = real_batches(landing)
    load_types = real.select("batch_id", "load_type").distinct().groupBy("batch_id").agg(F.min("load_type").alias("load_type"))
    per_key = (
        real.select("batch_id", key, error_count(rules).alias("errs"))
        .groupBy("batch_id", key)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("errs") > 0).alias("bad"), F.sum("errs").alias("errs"))
    )
    repeated = F.col(key).isNotNull() & (F.col("n") - F.col("bad") > 1)
    stats = per_key.groupBy("batch_id").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum("bad").cast("bigint").alias("bad_rows"),
        F.sum("errs").cast("bigint").alias("errors"),
        F.count_if(repeated).alias("repeated_ids"),
    )
    r = rate(F.col("bad_rows"), F.col("total_rows"))
    return stats.join(load_types, "batch_id").select(
        "batch_id",
        "load_type",
        "total_rows",
        "bad_rows",
        "errors",
        r.alias("quarantine_rate"),
        "repeated_ids",
        ((r > F.lit(threshold)) | (F.col("repeated_ids") > 0)).alias("refused"),
    )


def batch_arrivals(landing: DataFrame) -> DataFrame:
    """One row per real batch: its load type, batch time and arrival (least ``landed_at``)."""
    return (
        real_batches(landing)
        .groupBy("batch_id")
        .agg(F.min("load_type").alias("load_type"), F.min("landed_at").alias("arrived_at"))
        .withColumn("batch_time", batch_time("batch_id"))
    )


def late_batches(landing: DataFrame) -> DataFrame:
    """Batches that arrived after a batch with a later batch id.

    Works on the per-batch summary (one row per landing folder): each batch is
    compared with the greatest id that arrived strictly before it, and only for
    those found late are the batches that overtook them counted. Ordering ties by
    batch id keeps a same-instant arrival from counting.
    """
    earlier = Window.orderBy("arrived_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    arrivals = batch_arrivals(landing).select("batch_id", "arrived_at")
    late = arrivals.withColumn("newest", F.max("batch_id").over(earlier)).filter("newest > batch_id")
    other = arrivals.select(F.col("batch_id").alias("other_id"), F.col("arrived_at").alias("other_at"))
    return (
        late.join(other, (F.col("other_id") > F.col("batch_id")) & (F.col("other_at") < F.col("arrived_at")))
        .groupBy("batch_id", "arrived_at")
        .agg(F.count("*").alias("overtaken_by"))
    )


def landing_inventory(landing: DataFrame) -> DataFrame:
    """One row per landing folder: batch or not, size, arrival and stale rows."""
    per_ts = landing.groupBy("batch_id", "load_type", "batch_ts").agg(
        F.count(F.lit(1)).alias("c"), F.min("landed_at").alias("first_landed_at")
    )
    bt = batch_time("batch_id")
    return (
        per_ts.withColumn("batch_time", bt)
        .groupBy("batch_id", "load_type")
        .agg(
            F.first("batch_time", ignorenulls=True).alias("batch_time"),
            F.sum("c").cast("bigint").alias("rows"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.sum(F.when(~F.col("batch_ts").eqNullSafe(F.col("batch_time")), F.col("c")).otherwise(0))
            .cast("bigint")
            .alias("stale"),
        )
        .select(
            "batch_id",
            "load_type",
            F.col("batch_time").isNotNull().alias("is_batch"),
            "batch_time",
            "rows",
            "first_landed_at",
            F.when(F.col("batch_time").isNotNull(), F.col("stale")).alias("stale_rows"),
        )
    )


def approx_distinct_ids_per_batch(landing: DataFrame, key: str = "id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per real batch."""
    return (
        real_batches(landing)
        .groupBy("batch_id")
        .agg(F.approx_count_distinct(key, rsd).cast("double").alias("distinct_ids_estimate"))
    )


def approx_top_failing_names(
    landing: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    rule_name: str = "name_format",
    support: float = 0.001,
) -> DataFrame:
    """Names failing ``rule_name`` at least ``support`` of all its failures, with counts.

    Counts come from a two-phase hash aggregate (exact, hence within any error
    bound); the total is a scalar subquery over those counts, so no row is
    collected anywhere.
    """
    rule = next(r for r in rules if r.name == rule_name)
    failing = real_batches(landing).filter(rule.failed()).select(F.col(rule.column).alias("name"))
    counts = failing.groupBy("name").agg(F.count(F.lit(1)).alias("count_estimate"))
    # The total is summed from the per-name counts, so the rows are read once.
    total = counts.select(F.sum("count_estimate")).scalar()
    return counts.filter(F.col("count_estimate") >= total * F.lit(support))
