"""What a load will change, estimated before it runs.

Each batch's ids are kept as a theta sketch: a sample of hashed ids that can be united,
intersected and subtracted. The table's ids before a load are the union of the batches
loaded since the last full load, so no forecast reads the table itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.rules import DEFAULT_RULES, Rule, bad_row
from tidemark.operators.validate import real_batches

#: Binary logarithm of the ids that a sketch samples; up to so many, figures are exact. A sketch takes up to 2 MB.
#: Beyond, a share of the batch's ids is estimated from about 2^18 * batch size / table size of them: a
#: tenth of the table's size gives a standard error of at most 0.3 % of the batch.
SAMPLE_BITS = 18


def batch_id_sketches(landing: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, key: str = "id", bits: int = SAMPLE_BITS) -> DataFrame:
    """``batch_id``, ``load_type`` and ``ids``, the sketch of the valid rows' ids, per real batch."""
    valid_id = F.when(~bad_row(rules), F.col(key))
    return real_batches(landing).groupBy("batch_id").agg(F.min("load_type").alias("load_type"), F.theta_sketch_agg(valid_id, bits).alias("ids"))


def load_forecast(sketches: DataFrame, start: DataFrame, verdicts: DataFrame, key: str = "id", bits: int = SAMPLE_BITS) -> DataFrame:
    """Estimated ids that each batch updates, adds and removes if it is loaded in its turn.

    ``sketches`` is a stored ``batch_id_sketches``, ``start`` the table before the first batch
    and ``verdicts`` (as from ``batch_quality_trend``) tells which are ``refused``: those get a forecast but leave the
    table as it is. A partial batch removes nothing.
    """
    # Numbering takes one narrow row per batch through one task; the sketches stay where they are.
    in_order = Window.orderBy("batch_id")
    replaces = F.when((F.col("load_type") == "full") & ~F.col("refused"), 1).otherwise(0)
    turns = verdicts.select("batch_id", "refused", F.row_number().over(in_order).alias("turn"), F.sum(replaces).over(in_order).alias("full_loads"))
    batches = sketches.join(turns, "batch_id")
    first = start.agg(F.theta_sketch_agg(key, bits).alias("loaded")).select(F.lit(0).alias("turn"), F.lit(0).cast("bigint").alias("full_loads"), "loaded")
    loaded = batches.select("turn", "full_loads", F.when(~F.col("refused"), F.col("ids")).alias("loaded")).unionByName(first)
    since_full = Window.partitionBy("full_loads").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tables = loaded.select((F.col("turn") + 1).alias("turn"), F.theta_union_agg("loaded", bits).over(since_full).alias("held"))
    size = F.theta_sketch_estimate
    return batches.join(tables, "turn").select(
        "batch_id",
        "load_type",
        size(F.theta_intersection("ids", "held")).cast("double").alias("updated_ids"),
        size(F.theta_difference("ids", "held")).cast("double").alias("new_ids"),
        F.when(F.col("load_type") == "full", size(F.theta_difference("held", "ids"))).otherwise(0).cast("double").alias("removed_ids"),
    )
