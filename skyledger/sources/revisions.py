"""Merge-on-read tables, where updates append new revisions so that write cost depends only on the changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skyledger.operators.joins import skew_aware_join
from skyledger.sources.table import Period, Table

RowFilter = Callable[[DataFrame], DataFrame]


class RevisedTable(Table):
    """A table that exposes only the latest ``revision`` of each key. ``compact_tables`` removes superseded rows."""

    def revise(self, rows: DataFrame, step: str, **options) -> None:
        """Upsert ``rows``, superseding all rows with the same keys. A key must always map to the same partition."""
        self.append(
            rows.withColumn("revision", lit(self.commit.version + 1).cast("long")),
            step,
            **options,
        )

    @property
    def scattered_periods(self) -> list[Period]:
        return list({period for _, period in self._later_folders()})

    def scan(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Scan the current rows. Only partitions revised since compaction are joined, and only to their deltas."""
        requested_periods = None if periods is None else set(periods)
        delta_folders = [
            entry
            for entry in self._later_folders()
            if requested_periods is None or entry[1] in requested_periods
        ]
        if not delta_folders:
            return super().scan(requested_periods)
        revised_periods = {period for _, period in delta_folders}
        current_rows = self._current(
            super().scan(revised_periods), self._scan(delta_folders)
        )
        if requested_periods is not None:
            return (
                super()
                .scan(requested_periods - revised_periods)
                .unionByName(current_rows)
            )
        period = coalesce(col(self.spec.partitioning.name).cast("string"), lit(""))
        return (
            super()
            .scan()
            .filter(~period.isin([name or "" for name in revised_periods]))
            .unionByName(current_rows)
        )

    def stored_keys(self, periods: Collection[Period]) -> DataFrame:
        """Return the keys in ``periods``, including duplicates. Revisions never delete keys, so no join is needed."""
        return super().scan(periods).select(*self.spec.revision_key.columns)

    def read_thinned(
        self, periods: Collection[Period], key_filter: RowFilter
    ) -> DataFrame:
        """Read ``periods`` with lineage columns, applying ``key_filter`` to select keys before the revision join."""
        requested_periods = set(periods)
        delta_folders = [
            entry for entry in self._later_folders() if entry[1] in requested_periods
        ]
        return self._declared(
            self._current(
                key_filter(super().scan(requested_periods)),
                key_filter(self._scan(delta_folders)),
            ),
            lineage=True,
        )

    def written_since(self, version: int | None) -> DataFrame:
        """Return the current rows revised after ``version``, or all rows if it is ``None``."""
        if version is None:
            return self.read()
        folders = self._folders_since(version)
        # Exclude the first write from the deltas, since rows can only be superseded by a later write.
        delta_folders = [entry for entry in folders if entry[0] != folders[0][0]]
        return self._declared(
            self._current(
                self._scan(folders).filter(col("revision") > version),
                self._scan(delta_folders),
            )
        )

    def _current(self, rows: DataFrame, delta_rows: DataFrame) -> DataFrame:
        """Return the ``rows`` that are not superseded by a revision in ``delta_rows``."""
        key = self.spec.revision_key
        latest_revisions = delta_rows.groupBy(*key.columns).agg(
            F.max("revision").alias("newest")
        )
        joined = skew_aware_join(
            rows, latest_revisions, key.columns, "left", key.nulls_match
        )
        return joined.filter("newest IS NULL OR revision = newest").drop("newest")

    def _later_folders(self) -> list[list]:
        """Return the delta directories: all except each partition's base (its adopted files or first write)."""
        seen_periods = set()
        rewritten_days = set(self.commit.rewritten_days)
        delta_folders = []
        for write_id, period in self.commit.folders:
            if period in seen_periods or (
                self.commit.adopted and period not in rewritten_days
            ):
                delta_folders.append([write_id, period])
            seen_periods.add(period)
        return delta_folders
