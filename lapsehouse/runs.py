"""Run parameters shared by the jobs of one warehouse refresh."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """Identity and time of one warehouse run.

    Every timestamp a run writes (``loaded_at``, ``archived_at``,
    ``check_timestamp``) is this one instant, so that a rerun of the same
    run produces identical rows.
    """

    run_id: str
    run_ts: datetime

    def ts(self) -> Column:
        """The run time as a timestamp literal, independent of session time zone."""
        ts = self.run_ts if self.run_ts.tzinfo else self.run_ts.replace(tzinfo=timezone.utc)
        micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        return F.timestamp_micros(F.lit(micros))


#: The scheduled refresh these jobs report on when no run is given.
SCHEDULED_RUN = Run("run-20270110-0600", datetime(2027, 1, 10, 6, 0, tzinfo=timezone.utc))
