"""Parsing of wall-clock event text into calendar columns.

Event times in the feed are clock readings without a zone. They are parsed as
``TIMESTAMP_NTZ`` so that no session time zone can move them (a daylight-saving
gap would otherwise turn 02:30 into 03:30), and every calendar column is taken
from date and time fields rather than from zone-aware formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentstar.functions.text import strip

# Accepted shapes: a date, optionally followed by 'T' or one space and HH:MM,
# optional :SS and an optional fraction of 1 to 9 digits.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"

# English weekday names, Sunday first, indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def parse_wall_clock(col: Column | str) -> Column:
    """Parse event text to ``TIMESTAMP_NTZ``; anything not matching the shapes is null.

    The cast itself rejects impossible dates and times (30 February, hour 24).
    Year 0 is rejected too: it is not a calendar year.
    """
    c = strip(F.col(col) if isinstance(col, str) else col)
    ts = c.try_cast("timestamp_ntz")
    return F.when(c.rlike(WALL_CLOCK_PATTERN) & (F.substring(c, 1, 4) != "0000"), ts)


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The six calendar columns derived from a parsed wall-clock timestamp."""
    d = F.to_date(ts)
    return {
        "incident_date": d,
        "incident_time": F.when(
            ts.isNotNull(),
            F.concat(F.lpad(F.hour(ts).cast("string"), 2, "0"), F.lit(":"),
                     F.lpad(F.minute(ts).cast("string"), 2, "0")),
        ),
        "incident_year": F.year(ts).cast("long"),
        "incident_month": F.month(ts).cast("long"),
        "day_of_week": F.when(
            d.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(d))
        ),
        "hour_of_day": F.hour(ts).cast("long"),
    }
