"""Root-cause ranking for application-wide incidents.

A candidate is a service that began to degrade around the time the ticket was opened. It ranks higher
if its degradation was severe and if other services degraded after it, both this time and historically.
To avoid a pairwise join of services, each onset is compared with the application's onset count per slot.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    sequence,
    tanh,
    when,
)

from hourwise.functions.frames import before
from hourwise.functions.objectives import METRICS, log_burn_rate, misses_any_objective
from hourwise.functions.time import SLOT, period_number, period_start
from hourwise.operators.slots import group_by_service_slot
from hourwise.operators.versions import first_per_key
from hourwise.schemas import MAINTENANCE, SERVICE_KEY

# Minimum error budget burn rate for a slot to count as degraded. Minor SLO misses happen every
# day, and one just before an incident must not be mistaken for its onset.
DEGRADED_BURN_THRESHOLD = 2.0

# Number of slots within which degradation propagates between services. A service must have been healthy
# for this many slots for a degraded slot to count as a new onset.
SPREAD_SLOTS = 6

# Tickets are opened late, so the onset search extends further before the opening time than after it.
SLOTS_BEFORE_OPENING = 12
SLOTS_AFTER_OPENING = 3

# Pseudo-count of neutral onsets that shrinks the mean lead towards zero for services with little history.
HISTORY_DAMPING = 3


def detect_degradation_onsets(windows: DataFrame) -> DataFrame:
    """Return the slots in which a service began to degrade.

    ``severity`` is the mean log burn rate over the first slots. ``lead`` ranges from -1, if the onset
    followed the nearby onsets of other services, to 1, if it preceded them. ``lead_record`` is the
    service's damped mean lead over its earlier onsets.
    """
    log_burn = greatest(
        *(
            when(metric.is_bad(), log_burn_rate(metric.rate, metric.target))
            for metric in METRICS
        )
    )
    service_window = Window.partitionBy(*SERVICE_KEY).orderBy("slot_number")
    slot = col("slot_number")
    onsets_df = (
        group_by_service_slot(windows.filter(misses_any_objective()))
        .agg(F.max(log_burn).alias("burn"))
        .filter(col("burn") >= math.log1p(DEGRADED_BURN_THRESHOLD))
        .withColumns(
            {
                "severity": F.sum("burn").over(
                    service_window.rangeBetween(0, SPREAD_SLOTS - 1)
                )
                / SPREAD_SLOTS,
                "is_onset": coalesce(
                    slot - lag(slot).over(service_window) > SPREAD_SLOTS, lit(True)
                ),
            }
        )
        .filter("is_onset")
    )

    application_window = Window.partitionBy("application_id").orderBy(slot)
    following_onsets = F.sum("onsets").over(
        application_window.rangeBetween(0, SPREAD_SLOTS)
    )
    preceding_onsets = F.sum("onsets").over(
        application_window.rangeBetween(-SPREAD_SLOTS, 0)
    )
    lead_scores_df = (
        onsets_df.groupBy("application_id", slot)
        .agg(count("*").alias("onsets"))
        .withColumn(
            "lead",
            (following_onsets - preceding_onsets)
            / (following_onsets + preceding_onsets - col("onsets")),
        )
    )
    historical_lead = F.sum("lead").over(before(service_window)) / (
        count("lead").over(before(service_window)) + HISTORY_DAMPING
    )
    return onsets_df.join(lead_scores_df, ["application_id", "slot_number"]).select(
        *SERVICE_KEY,
        slot,
        "severity",
        "lead",
        coalesce(historical_lead, lit(0.0)).alias("lead_record")
    )


def rank_root_cause_candidates(windows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return the candidates for each unplanned, application-wide ticket, with their rank in ``place``.

    A ticket has no rows if no service degraded. Candidates are ranked once per application and
    opening slot, however many tickets share it.
    """
    opening_key = ["application_id", "opening_slot"]
    tickets_df = incidents.filter(
        col("service_id").isNull() & (col("kind") != MAINTENANCE)
    ).select(
        "incident_id",
        "application_id",
        period_number("opened_at", SLOT).alias("opening_slot"),
    )
    search_range = sequence(
        col("opening_slot") - SLOTS_BEFORE_OPENING,
        col("opening_slot") + SLOTS_AFTER_OPENING,
    )
    search_slots_df = (
        tickets_df.select(*opening_key)
        .distinct()
        .withColumn("slot_number", explode(search_range))
    )
    candidates_df = detect_degradation_onsets(windows).join(
        search_slots_df, ["application_id", "slot_number"]
    )

    # Saturate severity: it separates degradation from noise, but the worst-affected service is often not the cause.
    score = tanh("severity") * exp(col("lead") + col("lead_record"))
    scored_df = candidates_df.withColumn("score", score)
    rank_window = Window.partitionBy(*opening_key).orderBy(desc("score"), "service_id")
    evidence_cols = ("degraded_at", "severity", "lead", "lead_record", "score")
    return (
        first_per_key(
            scored_df, [*opening_key, "service_id"], desc("score"), asc("slot_number")
        )
        .withColumn("place", row_number().over(rank_window))
        .join(tickets_df, opening_key)
        .withColumn("degraded_at", period_start("slot_number", SLOT))
        .select("incident_id", "application_id", "place", "service_id", *evidence_cols)
    )
