"""Not-null, length and key constraints, which Parquet cannot enforce by itself."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wardcast.operators.skew import with_keys_in
from wardcast.policy import POSTCODE_MAX_LENGTH
from wardcast.schema import SCORED_FEATURES, STAY, STAY_KEY

NOT_NULL = "not_null"
MAX_LENGTH = "max_length"
DUPLICATE_KEY = "duplicate_key"
STORED_KEY = "stored_key"

_ROW_RULES = "row_rules"
_REASONS = {NOT_NULL: "missing_{}", MAX_LENGTH: "{}_too_long"}

ViolationCounts = dict[tuple[str, str], int]


class ConstraintError(ValueError):
    """Raised when rows violate constraints. ``breaches`` holds the counts by rule and column."""

    def __init__(self, violations: ViolationCounts):
        self.breaches = violations
        super().__init__(
            "; ".join(
                f"{rule} on {column}: {n} rows"
                for (rule, column), n in violations.items()
            )
        )


@dataclass(frozen=True)
class Constraints:
    """Row-level and key constraints for a table."""

    required: Sequence[str]
    key: Sequence[str]
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def refusal_reason(self) -> Column:
        """Return the first row-level violation, such as ``missing_age``, or null if valid."""
        clauses = (
            f"WHEN NOT ({check}) THEN '{_REASONS[rule].format(column)}'"
            for (rule, column), check in self._row_checks().items()
        )
        return F.expr(f"CASE {' '.join(clauses)} END")

    def is_met(self) -> Column:
        """Return a predicate for passing all row-level checks. Supports predicate pushdown."""
        return F.expr(
            " AND ".join(f"({check})" for check in self._row_checks().values())
        )

    def count(self, df: DataFrame, stored: DataFrame | None = None) -> ViolationCounts:
        """Count the rows that violate each rule, including rules with no violations.

        If ``stored`` is given, also count rows whose key already exists there. Row-level counts
        are collected as observed metrics in the same pass that feeds the key shuffle.
        """
        key, checks = list(self.key), self._row_checks()
        metrics = [
            F.count("*"),
            *(F.expr(f"count_if(NOT ({check}))") for check in checks.values()),
        ]
        keys = df.observe(_ROW_RULES, *metrics).select(*key, lit(1).alias("n"))
        key_rules = {DUPLICATE_KEY: "greatest(copies - 1, 0)"}
        if stored is not None:
            keys = keys.union(
                with_keys_in(stored.select(key), df, key).select(*key, lit(0))
            )
            key_rules[STORED_KEY] = "if(is_stored, copies, 0)"
        per_key = keys.groupBy(key).agg(
            F.expr("sum(n) AS copies"), F.expr("min(n) = 0 is_stored")
        )
        key_not_null = " AND ".join(f"`{name}` IS NOT NULL" for name in key)
        sum_exprs = (
            f"sum({expr}) FILTER (WHERE {key_not_null})" for expr in key_rules.values()
        )
        totals = per_key.selectExpr("sum(copies)", *sum_exprs)
        ((n_rows, *key_counts),) = totals.collect()

        n_observed, *row_counts = (
            _observed(totals, _ROW_RULES) if n_rows else [0] * len(metrics)
        )
        if n_rows and n_observed != n_rows:
            # Tasks retried after executor loss double-count observed metrics, so recompute them.
            _, *row_counts = df.agg(*metrics).first()
        rules = [*checks, *((rule, ",".join(key)) for rule in key_rules)]
        return {
            rule: n or 0
            for rule, n in zip(rules, [*row_counts, *key_counts], strict=True)
        }

    def violations(self, df: DataFrame, stored: DataFrame | None = None) -> DataFrame:
        """Return :meth:`count` as a DataFrame of ``rule``, ``column_name`` and ``n_rows``."""
        records = [(*rule, n) for rule, n in self.count(df, stored).items()]
        table = pa.table(
            list(zip(*records, strict=True)), ["rule", "column_name", "n_rows"]
        )
        return df.sparkSession.createDataFrame(table)

    def breaches(
        self, df: DataFrame, stored: DataFrame | None = None
    ) -> ViolationCounts:
        """Return the non-zero violation counts from :meth:`count`."""
        return {rule: n for rule, n in self.count(df, stored).items() if n}

    def enforce(self, df: DataFrame, stored: DataFrame | None = None) -> None:
        """Raise :class:`ConstraintError` if any constraint is violated."""
        if violations := self.breaches(df, stored):
            raise ConstraintError(violations)

    def _row_checks(self) -> dict[tuple[str, str], str]:
        """Map each (rule, column) to a SQL predicate that is true for valid rows and never null."""
        checks = {(NOT_NULL, name): f"`{name}` IS NOT NULL" for name in self.required}
        for name, limit in self.max_lengths.items():
            checks[MAX_LENGTH, name] = (
                f"`{name}` IS NULL OR char_length(`{name}`) <= {limit:d}"
            )
        return checks


def _observed(executed_df: DataFrame, name: str) -> list[int]:
    """Return the observed metrics recorded under ``name`` by an executed query.

    Avoids ``Observation``, which in Spark 4.1 leaves its session unserialisable and so breaks
    every MLlib model with a training summary in that session.
    """
    row = executed_df._jdf.queryExecution().observedMetrics().apply(name)
    return [row.getLong(i) for i in range(row.length())]


STAY_CONSTRAINTS = Constraints(
    required=[name for name in STAY.names if name != "discharge_date"],
    key=STAY_KEY,
    max_lengths={"postcode": POSTCODE_MAX_LENGTH},
)
SCORE_CONSTRAINTS = Constraints(required=SCORED_FEATURES.names, key=STAY_KEY)
