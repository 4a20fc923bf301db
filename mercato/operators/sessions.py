"""How far the sessions of the click-stream get on their way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Steps in the order in which a session has to take them, with the column that counts them.
STEPS = {"product_view": "viewed", "add_to_cart": "carted", "checkout": "checked_out", "purchase": "purchased"}


def session_funnel(activity: DataFrame) -> DataFrame:
    """Sessions per date of their first event, and how many of them reached each step.

    A step is reached at the earliest event of its type at or after the step before.  Each step is a
    join on the session with the events of its type, followed by a minimum on the same
    partitioning.  Nothing is gathered per session, so a session of any length passes through as a
    stream of rows, and repeated events don't matter.
    """
    events = activity.select("session_id", "event_type", "event_time")
    first, *later = STEPS
    sessions = events.groupBy("session_id").agg(
        F.to_date(F.min("event_time")).alias("session_date"),
        F.min(F.when(F.col("event_type") == first, F.col("event_time"))).alias(STEPS[first]))
    reached = ["session_date", STEPS[first]]
    for step in later:
        taken = events.where(F.col("event_type") == step).select(F.col("session_id").alias("_session"), "event_time")
        sessions = (sessions.join(taken, (F.col("session_id") == F.col("_session"))
                                  & (F.col("event_time") >= F.col(reached[-1])), "left")
                    .groupBy("session_id", *reached).agg(F.min("event_time").alias(STEPS[step])))
        reached.append(STEPS[step])
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"), *[F.count(c).alias(c) for c in reached[1:]])
