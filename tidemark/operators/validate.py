"""Validation of landing rows: annotate, split and select by rule.

A *landing frame* holds every row delivered to the landing roots with the
columns ``batch_id`` (folder name), ``load_type`` (root), the business columns
and ``batch_ts``.  Operators here work on any business schema; the rules say
which columns they read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.batch_ids import is_batch_id
from tidemark.functions.rules import DEFAULT_RULES, Rule, bad_row, errors_column, rule_by_name

# Business columns of the person table, in payload order.
PERSON_COLUMNS: tuple[str, ...] = ("id", "name", "age")


def real_batches(landing: DataFrame) -> DataFrame:
    """Rows of folders whose name is a 14-digit batch id; `_tmp` and the like drop out."""
    return landing.filter(is_batch_id("batch_id"))


def one_batch(landing: DataFrame, batch_id: str, load_type: str | None = None) -> DataFrame:
    cond = F.col("batch_id") == F.lit(batch_id)
    if load_type is not None:
        cond = cond & (F.col("load_type") == F.lit(load_type))
    return landing.filter(cond)


def annotate_errors(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Every input column plus ``_errors``: one struct per broken rule, in rule order.

    All rules run on every row with no short circuit, in one projection.
    """
    return df.withColumn("_errors", errors_column(rules))


def valid_rows(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows breaking no rule, in the input's own columns."""
    return df.filter(~bad_row(rules))


def invalid_rows(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Rows breaking at least one rule, with their ``_errors``."""
    return annotate_errors(df.filter(bad_row(rules)), rules)


def split_valid_invalid(
    df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """Complementary filters: together they are exactly the input, no row in both."""
    return valid_rows(df, rules), invalid_rows(df, rules)


def rows_failing_rule(
    df: DataFrame, rule_name: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Rows that break the named rule, whatever else they break."""
    return df.filter(rule_by_name(rule_name, rules).failed())


def payload_json(columns: Sequence[str] = PERSON_COLUMNS) -> Column:
    """The business columns as a JSON object; null members are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]))


def row_payload(
    landing: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    columns: Sequence[str] = PERSON_COLUMNS,
) -> DataFrame:
    """``batch_id, row_payload`` for every bad row of the real batches."""
    return (
        real_batches(landing)
        .filter(bad_row(rules))
        .select("batch_id", payload_json(columns).alias("row_payload"))
    )
