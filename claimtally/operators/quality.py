"""Named data quality rules and the handling of rows that violate them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("record", "warn", "drop", "fail")


class RuleViolationError(Exception):
    """Raised when rows violate a rule in ``fail`` mode."""

    def __init__(self, rule: str, failed_count: int):
        super().__init__(f"{failed_count} rows break the rule {rule}")
        self.rule = rule


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true for each row, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


@dataclass(frozen=True)
class RuleSet:
    """A set of named SQL conditions. A row violates a rule if its condition evaluates to false or null.

    ``record`` and its alias ``warn`` keep invalid rows, ``drop`` filters them out, and ``fail`` aborts the update.
    """

    rules: Mapping[str, str] = field(default_factory=dict)
    mode: str = "record"

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(
                f"unknown quality mode {self.mode!r}; use one of {', '.join(MODES)}"
            )

    def passes(self) -> Column:
        """Return a predicate that is true for rows that pass every rule, and false or null otherwise."""
        return reduce(and_, map(F.expr, self.rules.values()), F.lit(True))

    def broken(self) -> Column:
        """Return the comma-separated names of the rules each row violates, or an empty string if there are none."""
        return concat_matching_names(
            {name: ~F.expr(rule).eqNullSafe(True) for name, rule in self.rules.items()}
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for the rows retained in this mode."""
        return self.passes() if self.mode == "drop" else F.lit(True)

    def kept(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows retained in this mode."""
        return df.filter(self.keeps())

    def counted(self) -> list[Column]:
        """Return the conditions counted by :meth:`tally`: all rows, retained rows, then rows passing each rule."""
        return [F.lit(True), self.keeps(), *map(F.expr, self.rules.values())]

    def tally(self, df: DataFrame) -> DataFrame:
        """Return one row of metrics per rule: ``passed_count``, ``failed_count`` and the overall ``kept_count``."""
        return self.tally_of(
            df.agg(F.array(*map(F.count_if, self.counted())).alias("counts"))
        )

    def tally_of(self, totals_df: DataFrame) -> DataFrame:
        """Build the :meth:`tally` metrics from one row whose ``counts`` array holds the totals for :meth:`counted`."""
        counts = F.col("counts")
        rule_names = F.lit(list(self.rules)).cast("array<string>")
        passed_count = counts[F.col("number") + 2]
        return totals_df.select(
            counts, F.posexplode(rule_names).alias("number", "rule_name")
        ).select(
            "rule_name",
            passed_count.alias("passed_count"),
            (counts[0] - passed_count).alias("failed_count"),
            counts[1].alias("kept_count"),
        )

    def enforce(self, metrics_df: DataFrame) -> None:
        """In ``fail`` mode, raise :class:`RuleViolationError` if the :meth:`tally` metrics show a violation."""
        if self.mode == "fail" and (
            violation := metrics_df.filter("failed_count > 0")
            .orderBy("rule_name")
            .first()
        ):
            raise RuleViolationError(violation.rule_name, violation.failed_count)
