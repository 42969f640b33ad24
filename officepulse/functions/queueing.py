"""Queue staffing calculations based on the Erlang formulas."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    floor,
    greatest,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

# Starting this many standard deviations below the offered load makes the initial value irrelevant
# at floating-point precision.
_WARMUP_FACTOR = 12


def seats_needed(
    load: Column, mean_seconds: Column, target_seconds: float, target_level: float
) -> Column:
    """Return the minimum ``seats`` that meet a service target, and their ``service_level``.

    The target is to answer a ``target_level`` fraction of contacts within ``target_seconds``.
    ``load`` is the offered load (the mean number of busy seats) and must be positive.

    The wait probability (Erlang C) is derived from the inverse blocking probability (Erlang B). Its
    recurrence, ``1 + inverse * seats / load``, avoids powers and factorials that could overflow.
    The effect of the initial value decays, so the iteration count grows only with ``sqrt(load)``.
    """
    if not 0 < target_level < 1:
        raise ValueError("the share to be answered in time must lie between 0 and 1")

    def make_state(seats: Column, inverse: Column, level: Column) -> Column:
        fields = {"seats": seats, "inverse": inverse, "service_level": level}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def add_seat(acc: Column, seats: Column) -> Column:
        inverse = 1 + acc["inverse"] * seats / load
        headroom = seats - load
        p_wait = seats / (headroom * inverse + load)
        level = when(
            headroom > 0, 1 - p_wait * exp(-headroom * target_seconds / mean_seconds)
        ).otherwise(0.0)
        meets_target = acc["service_level"] >= target_level
        return when(meets_target, acc).otherwise(make_state(seats, inverse, level))

    # With this margin, even the probability of any wait is below 1 - target_level.
    margin = 2 - math.log1p(-target_level)
    min_seats = greatest(floor(load - _WARMUP_FACTOR * sqrt(load)), lit(0))
    max_seats = ceil(load + margin * (sqrt(load) + 1))
    initial = make_state(min_seats, lit(1.0), lit(0.0))
    return aggregate(sequence(min_seats + 1, max_seats), initial, add_seat).dropFields(
        "inverse"
    )
