"""Column expressions shared by the builders: time arithmetic and airline codes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from fleetmart.functions.codes import (
    FLIGHT_ID_PATTERN,
    MEL_CATEGORIES,
    REPORTER_CLASSES,
    SCHEDULED_KINDS,
    UNSCHEDULED_KINDS,
    flight_id_date,
    flight_id_part,
    role_of_class,
)
from fleetmart.functions.time import (
    ceil_day,
    day_of,
    epoch_micros,
    hours_between,
    micros_between,
    minutes_between,
    month_id,
    plus_seconds,
)

__all__ = [
    "FLIGHT_ID_PATTERN",
    "MEL_CATEGORIES",
    "REPORTER_CLASSES",
    "SCHEDULED_KINDS",
    "UNSCHEDULED_KINDS",
    "ceil_day",
    "day_of",
    "epoch_micros",
    "flight_id_date",
    "flight_id_part",
    "hours_between",
    "micros_between",
    "minutes_between",
    "month_id",
    "plus_seconds",
    "role_of_class",
]
