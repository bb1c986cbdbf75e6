"""Per-service alerts, debounced so that a single window cannot cause flapping."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lag, last, lead, lit, when
from pyspark.sql.streaming import DataStreamWriter

from hourwise.functions.frames import cumulative_frame
from hourwise.functions.objectives import SUCCESS_RATE
from hourwise.functions.time import SLOT, floor_to_period, timestamp_literal
from hourwise.plans.bounds import get_max_timestamp
from hourwise.schemas import BOOLEAN, INT, LONG, SERVICE_KEY, TEXT, TIME, schema
from hourwise.sources.layouts import ByDay, Layout
from hourwise.sources.table import Table
from hourwise.streaming.batches import MicroBatchState, cached, state_layout
from hourwise.streaming.event_time import NO_GRACE

TRANSITION_THRESHOLD_SLOTS = 3

_SERVICE_SLOT_KEY = (*SERVICE_KEY, "slot")

ALERT_LOG = Layout(
    schema(
        application_id=LONG, service_id=LONG, slot=TIME, state=TEXT, alert_number=INT
    ),
    ByDay("slot"),
    order=_SERVICE_SLOT_KEY,
)

# Rows with a non-null slot are open slots. The null-slot row summarises a service's closed slots:
# its current streak of good or bad slots, whether it is firing, and how many times it has fired.
ALERT_STATE = state_layout(
    schema(
        application_id=LONG,
        service_id=LONG,
        slot=TIME,
        is_bad=BOOLEAN,
        run=LONG,
        is_firing=BOOLEAN,
        alert_number=INT,
    )
)


def write_alert_transitions(
    windows: DataFrame,
    state: MicroBatchState,
    alert_log: Table,
    grace_period: timedelta = NO_GRACE,
) -> DataStreamWriter:
    """Append a row when an alert fires (three consecutive bad slots) or resolves (three consecutive good slots).

    A slot closes for all services once a slot more than ``grace_period`` later is seen, after which
    its late rows are dropped. Slots with no window that has a rate and target neither extend nor break a streak.
    """
    status_df = windows.filter(
        col(SUCCESS_RATE.rate).isNotNull() & col(SUCCESS_RATE.target).isNotNull()
    ).select(
        *SERVICE_KEY,
        floor_to_period("ts", SLOT).alias("slot"),
        SUCCESS_RATE.is_bad().alias("is_bad")
    )
    return status_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: update_alert_state(
            batch_df, batch_id, state, alert_log, grace_period
        )
    )


def update_alert_state(
    status_df: DataFrame,
    batch_id: int,
    state: MicroBatchState,
    alert_log: Table,
    grace_period: timedelta = NO_GRACE,
) -> None:
    """Process the slots closed by this micro-batch, save each service's state and log its alert transitions."""
    previous_df = state.before(batch_id)
    slot = col("slot")
    on_time_df = status_df.filter(
        coalesce(slot >= _first_open_slot(previous_df, grace_period), lit(True))
    )
    slots_df = on_time_df.unionByName(
        previous_df.filter(slot.isNotNull()).select(*status_df.columns)
    )
    is_open = slot >= _first_open_slot(slots_df, grace_period)
    slot_states_df = _compute_slot_states(
        previous_df.filter(slot.isNull()), _aggregate_by_slot(slots_df.filter(~is_open))
    )
    with cached(slot_states_df.filter(col("is_last") | col("is_change"))) as updates_df:
        summary_df = updates_df.filter("is_last").withColumn(
            "slot", timestamp_literal(None)
        )
        state.hand_on(
            batch_id,
            summary_df.unionByName(
                _aggregate_by_slot(slots_df.filter(is_open)), allowMissingColumns=True
            ),
        )
        new_state = when(col("is_firing"), "firing").otherwise("resolved")
        alert_log.ensure().append_new(
            updates_df.filter("is_change").withColumn("state", new_state),
            _SERVICE_SLOT_KEY,
        )


def _first_open_slot(slots_df: DataFrame, grace_period: timedelta) -> Column:
    return timestamp_literal(get_max_timestamp(slots_df, "slot")) - grace_period


def _aggregate_by_slot(status_df: DataFrame) -> DataFrame:
    return status_df.groupBy(*_SERVICE_SLOT_KEY).agg(bool_or("is_bad").alias("is_bad"))


def _compute_slot_states(summary_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Compute the alert state after each slot. A summary row (null slot) sorts first and counts as its whole streak."""
    window_spec = Window.partitionBy(*SERVICE_KEY).orderBy("slot")
    is_summary = col("slot").isNull()
    is_bad = col("is_bad")
    is_firing = col("is_firing")
    slot_count = coalesce("run", lit(1))
    streak_start = F.max(when(col("starts_run"), col("position") - slot_count)).over(
        cumulative_frame(window_spec)
    )
    should_fire = when(is_summary, is_firing).when(
        col("run") >= TRANSITION_THRESHOLD_SLOTS, is_bad
    )
    alert_increment = coalesce(
        "alert_number", (col("is_change") & is_firing).cast("int")
    )
    return (
        slots_df.unionByName(summary_df, allowMissingColumns=True)
        .withColumns(
            {
                "position": F.sum(slot_count).over(cumulative_frame(window_spec)),
                "starts_run": ~is_bad.eqNullSafe(lag(is_bad).over(window_spec)),
                "is_last": lead("slot").over(window_spec).isNull(),
            }
        )
        .withColumn("run", col("position") - streak_start)
        .withColumn(
            "is_firing",
            coalesce(
                last(should_fire, ignorenulls=True).over(cumulative_frame(window_spec)),
                lit(False),
            ),
        )
        .withColumn(
            "is_change",
            ~is_summary
            & (is_firing != lag(is_firing, default=False).over(window_spec)),
        )
        .withColumn(
            "alert_number", F.sum(alert_increment).over(cumulative_frame(window_spec))
        )
    )
