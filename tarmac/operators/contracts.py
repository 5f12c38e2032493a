"""Data contracts as distributed validation.

A rule is a named boolean column that is true when a row breaks it. Rules are
evaluated null-safely (a null result means the rule is not broken) and in one
pass: counts come back to the driver as one small row, rejected rows stay
distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named check. ``broken`` is true for a violating row; ``value`` is the offending value as text."""

    name: str
    broken: Column
    value: Column | None = None

    def test(self) -> Column:
        return F.coalesce(self.broken, F.lit(False))


class ContractViolation(Exception):
    """Raised when ``bad_rows`` rows of a batch break rules that must hold before writing; ``counts`` has the broken ones."""

    def __init__(self, counts: dict[str, int], bad_rows: int):
        self.counts, self.bad_rows = counts, bad_rows
        super().__init__(f"{bad_rows} rows break the contract: " + ", ".join(f"{k}={v}" for k, v in counts.items()))


def not_null_rule(name: str, columns: Sequence[str]) -> Rule:
    """Broken when any of ``columns`` is null."""
    broken = F.lit(False)
    for c in columns:
        broken = broken | F.col(c).isNull()
    return Rule(name, broken)


def domain_rule(name: str, column: str, values: Sequence[object]) -> Rule:
    """Broken when a non-null value is outside ``values`` (a null passes)."""
    return Rule(name, ~F.col(column).isin(list(values)), F.col(column).cast("string"))


def range_rule(name: str, column: str, low: object, high: object) -> Rule:
    """Broken when a non-null value is outside ``[low, high]``."""
    return Rule(name, ~F.col(column).between(low, high), F.col(column).cast("string"))


def max_length_rule(name: str, columns: Sequence[str], limit: int | Sequence[int]) -> Rule:
    """Broken when any column's text is longer than its limit."""
    limits = [limit] * len(columns) if isinstance(limit, int) else list(limit)
    broken = F.lit(False)
    value = F.lit(None).cast("string")
    for c, n in zip(columns, limits):
        too_long = F.coalesce(F.length(F.col(c)) > n, F.lit(False))
        broken = broken | too_long
        value = F.when(value.isNull() & too_long, F.col(c)).otherwise(value)
    return Rule(name, broken, value)


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``violations`` (rows breaking it) and ``passed``.

    All rules are counted in a single aggregate, then unpivoted.
    """
    wide = df.agg(*[F.count_if(r.test()).alias(f"_r{i}") for i, r in enumerate(rules)])
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(r.name).alias("rule"), F.col(f"_r{i}").alias("violations"))
                    for i, r in enumerate(rules)
                ]
            )
        ).alias("r")
    ).select("r.rule", "r.violations")
    return long.withColumn("passed", F.col("violations") == 0)


def broken_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every (row, broken rule) pair: the input columns plus ``rule`` and ``bad_value``."""
    tagged = F.array(
        *[
            F.when(
                r.test(),
                F.struct(
                    F.lit(r.name).alias("rule"),
                    (r.value if r.value is not None else F.lit(None)).cast("string").alias("bad_value"),
                ),
            )
            for r in rules
        ]
    )
    return (
        df.withColumn("_hit", F.explode(F.filter(tagged, lambda x: x.isNotNull())))
        .withColumn("rule", F.col("_hit.rule"))
        .withColumn("bad_value", F.col("_hit.bad_value"))
        .drop("_hit")
    )


def passes_all(rules: Sequence[Rule]) -> Column:
    """True for a row that breaks none of ``rules``."""
    ok = F.lit(True)
    for r in rules:
        ok = ok & ~r.test()
    return ok


def enforce(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows of ``df``, ready to write; raises ``ContractViolation`` if any breaks a rule.

    Broken rules are counted while the rows are computed and checkpointed, so no second pass is needed.
    """
    seen = Observation()
    counted = [F.count_if(r.test()).alias(r.name) for r in rules]
    rows = df.observe(seen, F.count_if(~passes_all(rules)).alias("_bad_rows"), *counted).checkpoint()
    counts = seen.get
    if bad_rows := counts.pop("_bad_rows", 0):
        raise ContractViolation({name: n for name, n in counts.items() if n}, bad_rows)
    return rows
