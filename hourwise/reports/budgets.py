"""Error budget burndown and burn rate alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from hourwise.functions.aggregates import exceeds
from hourwise.functions.frames import cumulative_frame, trailing_frame
from hourwise.functions.objectives import SUCCESS_RATE, Metric
from hourwise.functions.time import HOUR, SLOT, floor_to_period, month_key, period_start
from hourwise.operators.per_metric import aggregate_per_metric
from hourwise.operators.slots import group_by_service_slot
from hourwise.schemas import SERVICE_KEY

# Margin, in requests, by which a budget must be exceeded, so floating-point error cannot mark it exhausted.
BUDGET_TOLERANCE = 0.00001

BURN_SLOTS = {"burn_5m": 1, "burn_30m": 6, "burn_1h": 12, "burn_6h": 72}

# Burn rates that consume 2% of a 30-day budget in one hour (page) and 5% in six hours (ticket).
PAGE_BURN_RATE = 14.4
TICKET_BURN_RATE = 6.0


def compute_burndown(windows: DataFrame) -> DataFrame:
    """Compute hourly and month-to-date missed requests and allowed misses per service and metric."""

    def budget_aggregates(metric: Metric) -> dict[str, Column]:
        has_budget = metric.has_budget()
        return {
            "missed": F.sum(when(has_budget, metric.missed())),
            "allowed": F.sum(when(has_budget, metric.allowed())),
        }

    hourly_budgets = aggregate_per_metric(
        windows.withColumn("ts_hour", floor_to_period("ts", HOUR)),
        "ts_hour",
        budget_aggregates,
    )
    month_to_date = cumulative_frame(
        Window.partitionBy(*SERVICE_KEY, "metric", month_key("ts_hour")).orderBy(
            "ts_hour"
        )
    )
    missed = col("missed_to_date")
    allowed = col("allowed_to_date")
    return (
        hourly_budgets.filter(col("missed").isNotNull())
        .withColumns(
            {
                "missed_to_date": F.sum("missed").over(month_to_date),
                "allowed_to_date": F.sum("allowed").over(month_to_date),
            }
        )
        .withColumns(
            {
                "budget_used": try_divide(missed, allowed),
                "exhausted": missed - allowed > BUDGET_TOLERANCE,
            }
        )
    )


def burn_alerts(windows: DataFrame) -> DataFrame:
    """Return the slots that trigger a multiwindow burn rate alert on a service's success rate error budget.

    Both lookbacks must exceed the threshold: the long one shows that the burn is significant and
    the short one that it is ongoing.
    """
    slots = group_by_service_slot(windows.filter(SUCCESS_RATE.has_budget())).agg(
        F.sum(SUCCESS_RATE.missed()).alias("missed"),
        F.sum(SUCCESS_RATE.allowed()).alias("allowed"),
    )
    slot_spec = Window.partitionBy(*SERVICE_KEY).orderBy("slot_number")

    def burn_rate(num_slots: int) -> Column:
        frame = trailing_frame(slot_spec, num_slots)
        return try_divide(F.sum("missed").over(frame), F.sum("allowed").over(frame))

    is_page = exceeds("burn_1h", PAGE_BURN_RATE) & exceeds("burn_5m", PAGE_BURN_RATE)
    is_ticket = exceeds("burn_6h", TICKET_BURN_RATE) & exceeds(
        "burn_30m", TICKET_BURN_RATE
    )
    return (
        slots.withColumns(
            {name: burn_rate(num_slots) for name, num_slots in BURN_SLOTS.items()}
        )
        .filter(is_page | is_ticket)
        .select(
            *SERVICE_KEY,
            period_start("slot_number", SLOT).alias("slot"),
            when(is_page, "page").otherwise("ticket").alias("severity"),
            *BURN_SLOTS,
        )
    )
