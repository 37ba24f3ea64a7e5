"""Declarative row rules and the columns that evaluate them.

A rule is a name, the column it checks and a function that turns that column
into a boolean "this row breaks the rule" expression.  Every rule stays a plain
Catalyst expression, so evaluating any number of rules is one projection inside
whole-stage codegen: no Python UDF, no shuffle, one scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# The element type of the `_errors` column: one struct per broken rule.
ERROR_STRUCT_DDL = "struct<name:string,message:string,columns:array<string>>"
ERRORS_DDL = f"array<{ERROR_STRUCT_DDL}>"


@dataclass(frozen=True)
class Rule:
    """One row rule.

    ``fails`` maps the checked column to a boolean Column that is true exactly
    when the row breaks the rule (never null).  ``message`` maps the same column
    to the readable error text.  ``criticality`` is kept for reporting; every
    rule of criticality ``error`` sends a row to quarantine.
    """

    name: str
    column: str
    fails: Callable[[Column], Column]
    message: Callable[[Column], Column]
    criticality: str = "error"
    description: str = field(default="", compare=False)

    def failed(self) -> Column:
        return F.coalesce(self.fails(F.col(self.column)), F.lit(False))

    def error_message(self) -> Column:
        return self.message(F.col(self.column))

    def where_clause(self) -> str:
        """SQL text of a predicate that selects the rows breaking this rule."""
        return self.description or f"NOT ({self.name})"


def not_null(name: str, column: str) -> Rule:
    """Fails a null value; an empty string passes."""
    return Rule(
        name=name,
        column=column,
        fails=lambda c: c.isNull(),
        message=lambda c: F.lit(f"Column '{column}' value is null"),
        description=f"`{column}` IS NULL",
    )


def _full_match(pattern: str) -> str:
    """Anchor a ``^...$`` pattern at the absolute start and end of the text.

    Java's ``$`` also matches before a final line terminator, which would let a
    trailing U+2028 or U+0085 pass; ``\\z`` does not.
    """
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return f"\\A(?:{body})\\z"


def regex_match(name: str, column: str, pattern: str) -> Rule:
    """Fails a non-null value that does not wholly match ``pattern``; null passes."""
    java_pattern = _full_match(pattern)
    sql_pattern = java_pattern.replace("\\", "\\\\").replace("'", "\\'")  # as a string literal of Spark SQL
    return Rule(
        name=name,
        column=column,
        fails=lambda c: c.isNotNull() & ~c.rlike(java_pattern),
        message=lambda c: F.concat(
            F.lit("Value '"),
            c.cast("string"),
            F.lit(f"' in column '{column}' does not match pattern '{pattern}'"),
        ),
        description=f"`{column}` IS NOT NULL AND NOT regexp_like(`{column}`, '{sql_pattern}')",
    )


# Pattern of a valid person name: ASCII letters and white space only.
NAME_PATTERN = r"^[A-Za-z\s]+$"

# The default rule set of the person table, in evaluation and reporting order.
DEFAULT_RULES: tuple[Rule, ...] = (
    not_null("id_not_null", "id"),
    not_null("name_not_null", "name"),
    not_null("age_not_null", "age"),
    regex_match("name_format", "name", NAME_PATTERN),
)


def rule_by_name(name: str, rules: Sequence[Rule] = DEFAULT_RULES) -> Rule:
    for r in rules:
        if r.name == name:
            return r
    raise KeyError(f"unknown rule {name!r}; known: {[r.name for r in rules]}")


def errors_column(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """``array<struct<name, message, columns>>`` of every broken rule, in rule order."""
    structs = [
        F.when(
            r.failed(),
            F.struct(
                F.lit(r.name).alias("name"),
                r.error_message().alias("message"),
                F.array(F.lit(r.column)).alias("columns"),
            ),
        )
        for r in rules
    ]
    if not structs:
        return F.array().cast(ERRORS_DDL)
    return F.array_compact(F.array(*structs)).cast(ERRORS_DDL)


def bad_row(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """True when the row breaks at least one rule (plain predicates, no arrays)."""
    cond = F.lit(False)
    for r in rules:
        cond = cond | r.failed()
    return cond


def error_count(rules: Sequence[Rule] = DEFAULT_RULES) -> Column:
    """Number of rules the row breaks."""
    total = F.lit(0)
    for r in rules:
        total = total + r.failed().cast("int")
    return total
