"""Event-time validation for streaming jobs. Phones upload late and clocks can be decades off."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from feedloom.functions.times import DAY, HOUR, MINUTE, to_epoch


@dataclass(frozen=True)
class EventTimeTolerance:
    """Allowed skew between a record's ``event_time`` and its message's ``received_at``, in seconds.

    Attributes:
        late: Maximum delay between an event and the arrival of its message.
        early: Maximum amount by which the device clock may run ahead.
        disorder: Maximum amount by which ``received_at`` may be out of order within a partition.
    """

    late: int = DAY
    early: int = 10 * MINUTE
    disorder: int = HOUR

    def holds(self) -> Column:
        """Return whether the event time is within tolerance, or false if a timestamp is null."""
        return coalesce(_event_time_skew().between(-self.late, self.early), lit(False))

    def is_not_early(self) -> Column:
        """Return whether the event time is within the ``early`` tolerance, ignoring lateness."""
        return _event_time_skew() <= self.early


def _event_time_skew() -> Column:
    return col("event_time") - to_epoch(col("received_at"))
