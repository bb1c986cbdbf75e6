"""Aggregation of windows into five-minute slots.

After this step each service has at most one row per slot, regardless of input volume. Sorting a
service's history in a single task is therefore bounded at about 105,000 rows per year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.group import GroupedData

from hourwise.functions.objectives import SUCCESS_RATE
from hourwise.functions.time import HOUR, SLOT, period_number
from hourwise.schemas import SERVICE_KEY

SLOTS_PER_HOUR = HOUR // SLOT


def slot_number() -> Column:
    """Return the sequential index of each window's slot, aliased as ``slot_number``."""
    return period_number("ts", SLOT).alias("slot_number")


def group_by_service_slot(windows: DataFrame, *extra_keys: str) -> GroupedData:
    """Group windows by service key (which excludes name and project), any ``extra_keys`` and slot."""
    return windows.groupBy(*SERVICE_KEY, *extra_keys, slot_number())


def get_failing_slots(windows: DataFrame) -> DataFrame:
    """Return the distinct slots in which each service breached its success rate target."""
    return (
        windows.filter(SUCCESS_RATE.is_bad())
        .select(*SERVICE_KEY, slot_number())
        .distinct()
    )
