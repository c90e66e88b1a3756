"""Named data-quality rules on a dataset.

A rule is a name, a boolean SQL predicate and an action: ``expect`` only counts violations,
``fail`` stops publication when any row violates it. A null predicate counts as a violation.
All rules are evaluated in one aggregate pass; only the per-rule counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str | Column
    action: str = "expect"  # "expect" or "fail"

    def column(self) -> Column:
        return F.expr(self.predicate) if isinstance(self.predicate, str) else self.predicate


class QualityError(Exception):
    """Raised when a must-hold rule is violated; names the rule."""

    def __init__(self, rule: str, violations: int):
        super().__init__(f"quality rule {rule!r} violated by {violations} row(s)")
        self.rule = rule
        self.violations = violations


def quality_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: rule, action, passed (predicate true), failed (false or null)."""
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(F.coalesce(r.column(), F.lit(False))).alias(f"_p{i}"))
    aggs.append(F.count(F.lit(1)).alias("_n"))
    counts = df.agg(*aggs)
    per_rule = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                                  F.col(f"_p{i}").alias("passed"),
                                  (F.col("_n") - F.col(f"_p{i}")).alias("failed"))
                         for i, r in enumerate(rules)])
    return counts.select(F.inline(per_rule))


def check(df: DataFrame, rules: Sequence[Rule]) -> list[dict]:
    """Evaluate the rules, raise :class:`QualityError` for the first violated ``fail`` rule,
    and return the report rows."""
    report = [r.asDict() for r in quality_report(df, rules).collect()]
    for row in report:
        if row["action"] == "fail" and row["failed"] > 0:
            raise QualityError(row["rule"], row["failed"])
    return report
