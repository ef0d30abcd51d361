"""The address history as a stored table that goes on from snapshot run to snapshot run.

Each run looks only at people with newly committed rows and writes only the versions it
closes or opens; see ``FactStore`` for how runs are committed. A new session on the same
folder continues after the last committed run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.plans.history import HISTORY_COLUMNS, PERSON, replay_snapshots, snapshot_changes, state_at_cutoff
from agora.plans.incremental import FactStore
from agora.plans.schedule import RunSchedule

TABLE = "address_history"
HISTORY_SCHEMA = (
    "customer_unique_id string, zip_code_prefix string, city string, state string, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


class HistoryStore:
    """Snapshot history under one folder (see the module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._rows = FactStore(spark, root, {TABLE: (PERSON, "valid_from")})

    @property
    def cutoff(self) -> datetime | None:
        """Cutoff of the last committed run."""
        return self._rows.as_of

    def current(self) -> DataFrame:
        stored = self._rows.current(TABLE)
        return self.spark.createDataFrame([], HISTORY_SCHEMA) if stored is None else stored.select(*HISTORY_COLUMNS)

    def backfill(self, customers_log: DataFrame, schedule: RunSchedule) -> None:
        """Fill an empty store with the outcome of every run of ``schedule``, in one pass."""
        if self.cutoff is not None:
            raise ValueError(f"the history already holds the runs until {self.cutoff}")
        self._rows.apply({TABLE: replay_snapshots(customers_log, schedule)}, schedule.last)

    def snapshot(self, customers_log: DataFrame, cutoff: datetime) -> bool:
        """Run the snapshot at ``cutoff``; a run at or before the last committed one changes nothing.

        Returns whether the run was new.
        """
        last = self.cutoff
        if last is not None and cutoff <= last:
            return False
        rows = customers_log
        if last is not None:
            arrived = (F.col("committed_at") > F.lit(last)) & (F.col("committed_at") <= F.lit(cutoff))
            rows = rows.join(rows.filter(arrived).select(PERSON).distinct(), PERSON, "left_semi")
        self._rows.apply({TABLE: snapshot_changes(self.current(), state_at_cutoff(rows, cutoff))}, cutoff)
        return True
