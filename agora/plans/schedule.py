"""Regular run schedules: cutoffs ``first + (i - 1) * step`` for runs ``i = 1..count``.

Because the cutoffs are evenly spaced, the run that first sees a row and the number of
cutoffs before an instant are integer arithmetic on the row itself. Hundreds of scheduled
runs can therefore be replayed in one set-based pass instead of one Spark job per run.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_datetime(d: date | datetime) -> datetime:
    return d if isinstance(d, datetime) else datetime(d.year, d.month, d.day)


def _ceil_div(n: Column, d: int) -> Column:
    """Exact ceiling of ``n / d`` for non-negative longs ``n`` and positive ``d``, in whole numbers."""
    return F.call_function("div", n + F.lit(d - 1), F.lit(d).cast("long"))


@dataclass(frozen=True)
class RunSchedule:
    first: datetime
    step: timedelta
    count: int

    @classmethod
    def daily(cls, first: date | datetime, last: date | datetime) -> "RunSchedule":
        a, b = _as_datetime(first), _as_datetime(last)
        return cls(a, timedelta(days=1), (b - a).days + 1)

    @classmethod
    def single(cls, cutoff: datetime) -> "RunSchedule":
        return cls(cutoff, timedelta(days=1), 1)

    @property
    def step_us(self) -> int:
        return int(self.step / timedelta(microseconds=1))

    def cutoff(self, run_no: int) -> datetime:
        return self.first + (run_no - 1) * self.step

    @property
    def last(self) -> datetime:
        return self.cutoff(self.count)

    def split_by_months(self, months: int = 3) -> list["RunSchedule"]:
        """Consecutive sub-schedules of a daily schedule, ``months`` calendar months each.

        Every cutoff stays a run of its own; a part is what one job invocation loads.
        """
        out, start = [], self.first
        while start <= self.last:
            nxt = start.replace(day=1)
            for _ in range(months):
                nxt = (nxt + timedelta(days=32)).replace(day=1)
            end = min(nxt - timedelta(days=1), self.last)
            out.append(RunSchedule(start, self.step, int((end - start) / self.step) + 1))
            start = nxt
        return out

    def cutoff_col(self, run_no: Column) -> Column:
        """Cutoff of a run number column, as ``timestamp_ntz``."""
        return F.timestamp_add("MICROSECOND", (run_no.cast("long") - 1) * F.lit(self.step_us), F.lit(self.first))

    def runs(self, spark: SparkSession) -> DataFrame:
        """One row per run: ``run_no``, ``cutoff``. Its size is the run count, not the data."""
        r = spark.range(1, self.count + 1).select(F.col("id").cast("int").alias("run_no"))
        return r.withColumn("cutoff", self.cutoff_col(F.col("run_no")))

    def _offset_us(self, ts: Column) -> Column:
        return F.timestamp_diff("MICROSECOND", F.lit(self.first), ts)

    def first_run_at_or_after(self, ts: Column) -> Column:
        """Index of the first cutoff ``>= ts`` (``count + 1`` or more when none; NULL stays NULL)."""
        later = 1 + _ceil_div(self._offset_us(ts), self.step_us)
        return F.when(ts <= F.lit(self.first), F.lit(1).cast("long")).otherwise(later)

    def runs_before(self, ts: Column) -> Column:
        """Number of cutoffs strictly before ``ts``, between 0 and ``count``."""
        later = F.least(_ceil_div(self._offset_us(ts), self.step_us), F.lit(self.count).cast("long"))
        return F.when(ts <= F.lit(self.first), F.lit(0).cast("long")).otherwise(later)
