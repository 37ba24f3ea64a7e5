"""Pipeline-health reports over the quarantine table, the current table and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.history import END, START
from tidemark.operators.quarantine import QUARANTINE_COLUMNS, QUARANTINE_DDL

PAYLOAD_DDL = "id bigint, name string, age bigint"

# Metric names and descriptions of the five-row health scorecard, in report order.
SCORECARD = (
    ("Bronze active records", "Rows in the current table"),
    ("Silver active records", "Open history versions (__END_AT is null)"),
    ("Silver closed (historical)", "History versions ended by an update or a delete"),
    ("Total quarantine errors", "Quarantine records, one per broken rule per bad row"),
    ("Distinct rules triggered", "Different rules that have fired"),
)


def empty_quarantine(spark: SparkSession) -> DataFrame:
    """A typed empty quarantine table, standing in for a table that does not exist yet."""
    return spark.createDataFrame([], QUARANTINE_DDL)


def errors_by_rule(quarantine: DataFrame) -> DataFrame:
    """Error count per rule and faulty column, largest first."""
    return (
        quarantine.groupBy("rule_name", "faulty_column")
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy(F.col("error_count").desc(), "rule_name", "faulty_column")
    )


def errors_by_run(quarantine: DataFrame) -> DataFrame:
    """Per pipeline and run: errors, sorted set of rules fired and first error time."""
    return (
        quarantine.groupBy("pipeline_name", "run_id")
        .agg(
            F.count(F.lit(1)).alias("total_errors"),
            F.sort_array(F.collect_set("rule_name")).alias("rules_triggered"),
            F.min("quarantine_timestamp").alias("first_error_at"),
        )
        .orderBy("first_error_at", "pipeline_name", "run_id")
    )


def distinct_rules(quarantine: DataFrame) -> DataFrame:
    """Number of different rules that have fired (0 for an empty table)."""
    return quarantine.agg(F.count_distinct("rule_name").alias("distinct_rules"))


def errors_by_batch(quarantine: DataFrame) -> DataFrame:
    """Error count per batch time, load type and rule."""
    return quarantine.groupBy("quarantine_timestamp", "load_type", "rule_name").agg(
        F.count(F.lit(1)).alias("error_count")
    )


def quarantine_dedup(quarantine: DataFrame) -> DataFrame:
    """One copy of every record, all nine columns compared exactly."""
    return quarantine.select(*QUARANTINE_COLUMNS).dropDuplicates()


def quarantine_reruns(quarantine: DataFrame) -> DataFrame:
    """Runs whose records were appended more than once, with the surplus copies."""
    per_record = quarantine.groupBy(*QUARANTINE_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_record.groupBy("run_id")
        .agg(F.sum("c").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_records"))
        .withColumn("surplus", F.col("records") - F.col("distinct_records"))
        .filter(F.col("surplus") > 0)
    )


def quarantine_payload_rows(quarantine: DataFrame, payload_ddl: str = PAYLOAD_DDL) -> DataFrame:
    """Quarantine payloads parsed back into typed rows; a missing member is null."""
    parsed = F.from_json("row_payload", payload_ddl)
    return quarantine.select("rule_name", "quarantine_timestamp", "run_id", parsed.alias("p")).select(
        "rule_name", "quarantine_timestamp", "run_id", "p.*"
    )


def current_duplicate_ids(current: DataFrame, key: str = "id") -> DataFrame:
    """Ids stored more than once, with the number of distinct row images among the copies."""
    rest = [c for c in current.columns if c != key]
    return (
        current.groupBy(key, *rest)
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy(key)
        .agg(F.sum("c").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"))
        .filter(F.col("copies") > 1)
    )


def ordered_current(current: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    return current.orderBy(*keys)


def ordered_history(history: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    return history.orderBy(*keys, START)


def ordered_log(log: DataFrame) -> DataFrame:
    return log.orderBy("source_batch", "logged_at")


def health_scorecard(current: DataFrame, history: DataFrame, quarantine: DataFrame | None) -> DataFrame:
    """Five ``(metric, value, description)`` rows; three one-row aggregates, no collect."""
    spark = current.sparkSession
    if quarantine is None:
        quarantine = empty_quarantine(spark)
    (m0, d0), (m1, d1), (m2, d2), (m3, d3), (m4, d4) = SCORECARD

    def rows(frame: DataFrame, items: list[tuple[str, str, str]]) -> DataFrame:
        structs = [
            F.struct(F.lit(m).alias("metric"), F.col(v).cast("bigint").alias("value"), F.lit(d).alias("description"))
            for m, v, d in items
        ]
        return frame.select(F.inline(F.array(*structs)))

    bronze = rows(current.agg(F.count(F.lit(1)).alias("n")), [(m0, "n", d0)])
    silver = rows(
        history.agg(
            F.count_if(F.col(END).isNull()).alias("open"), F.count_if(F.col(END).isNotNull()).alias("closed")
        ),
        [(m1, "open", d1), (m2, "closed", d2)],
    )
    quar = rows(
        quarantine.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rule_name").alias("r")),
        [(m3, "n", d3), (m4, "r", d4)],
    )
    return bronze.unionByName(silver).unionByName(quar)


def reconcile(
    current: DataFrame,
    open_versions: DataFrame,
    keys: Sequence[str] = ("id",),
    payload: Sequence[str] = ("name", "age"),
    order_col: str = "batch_ts",
) -> DataFrame:
    """Keys where the current table and the open history versions disagree (null-safe).

    A key the current table holds twice is represented by its latest write.
    """
    keys, payload = list(keys), list(payload)
    cur = current.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(order_col)).alias("c"))
    hist = open_versions.select(*keys, F.struct(*payload).alias("h"))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"h.{c}"))
    return (
        cur.join(hist, keys, "full_outer")
        .filter(F.col("c").isNull() | F.col("h").isNull() | ~same)
        .select(
            *keys,
            *[F.col(f"c.{c}").alias(f"current_{c}") for c in payload],
            *[F.col(f"h.{c}").alias(f"history_{c}") for c in payload],
        )
    )


def table_difference(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Rows in one table and not the other, with multiplicity, tagged by side.

    Each distinct row is counted +1 per left copy and -1 per right copy in one
    aggregation (combined map-side, nulls equal), and the surplus is emitted.
    """
    cols = left.columns
    signed = left.select(*cols, F.lit(1).alias("_d")).unionByName(right.select(*cols, F.lit(-1).alias("_d")))
    diff = signed.groupBy(*cols).agg(F.sum("_d").alias("_d")).filter(F.col("_d") != 0)
    side = F.when(F.col("_d") > 0, F.lit(left_name)).otherwise(F.lit(right_name))
    return diff.select(side.alias("side"), *cols, F.explode(F.sequence(F.lit(1), F.abs("_d"))).alias("_n")).drop(
        "_n"
    )
