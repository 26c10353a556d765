"""Per-group sums that are updated incrementally as stays change, without a full recomputation.

The *ledger* is an append-only log of each stay's contribution. To update a stay, its previous
entries are reversed and its new entry is added. Only these signed deltas are then applied to the
totals. A stay that changes group is thus subtracted from one group and added to the other, and a
no-op update writes no entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardcast.sources.table import Table

# After this many appends, a ledger partition is compacted to net out its reversed entries.
MOST_APPENDS = 32


class RunningTotals:
    """Maintains ``totals_table`` as the sums of ``ledger_table``, grouped by the totals key.

    The non-key columns of ``totals_table`` must be integers or decimals, so reversals cancel exactly.
    """

    def __init__(self, ledger_table: Table, totals_table: Table):
        self._ledger = ledger_table
        self._totals = totals_table
        self._group = self._totals.key
        self._measures = [
            name for name in self._totals.schema.names if name not in self._group
        ]

    def contributions(self, stay_keys: DataFrame | None = None) -> DataFrame:
        """Return the current net contributions of all stays, or of those matching ``stay_keys``."""
        return self._net(
            self._ledger.read() if stay_keys is None else self._ledger.lookup(stay_keys)
        )

    def reset(self, contributions: DataFrame) -> DataFrame:
        """Overwrite the ledger with ``contributions``, then rebuild and return the totals."""
        return self._totals.replace(
            self._add_up(self._ledger.replace(contributions), self._group)
        )

    def revise(
        self, stay_keys: DataFrame, contributions: DataFrame, batch_tag: str
    ) -> DataFrame:
        """Replace the contributions for ``stay_keys`` with ``contributions`` and return the totals."""
        reversals = self._ledger.lookup(stay_keys).withColumns(
            {m: -col(m) for m in self._measures}
        )
        entries = reversals.union(contributions.select(reversals.columns))
        deltas = self._ledger.append(self._net(entries), batch_tag).select(
            self._totals.schema.names
        )
        totals = self._add_up(self._totals.read().union(deltas), self._group)
        totals = self._totals.replace(totals, batch_tag)
        self._ledger.compact(MOST_APPENDS, self._net)
        return totals

    def _net(self, entries: DataFrame) -> DataFrame:
        return self._add_up(
            entries, [name for name in entries.columns if name not in self._measures]
        )

    def _add_up(self, df: DataFrame, group_columns: list[str]) -> DataFrame:
        sums = df.groupBy(group_columns).agg(
            *(F.sum(name).alias(name) for name in self._measures)
        )
        return sums.filter(" OR ".join(f"{name} <> 0" for name in self._measures))
