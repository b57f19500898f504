"""Window specifications over each slot's history.

Use these only on current facts, which have at most one row per slot and calendar day, so window partitions
do not grow with the number of accounts or duplicate writes.
"""

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import unix_date


def slot_window() -> WindowSpec:
    """Return a window partitioned by slot and ordered by day."""
    return Window.partitionBy("pid").orderBy(unix_date("day"))


def calendar_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-slot range window between two inclusive calendar-day offsets; negative offsets are earlier days."""
    return slot_window().rangeBetween(start, end)
