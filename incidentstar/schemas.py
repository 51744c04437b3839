"""Declared schemas of the feed, the cleaned records and the star tables.

Identifiers are always text: the feed's officer ids keep leading zeros, so no
column of the raw feed is ever read with type inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields a feed record carries, in the feed's order and spelling.
RAW_FIELDS = [
    "uniqueid",
    "incident_num",
    "incident_type",
    "occured_date_time",
    "precinct",
    "sector",
    "beat",
    "officer_id",
    "subject_id",
    "subject_race",
    "subject_gender",
]

ID_FIELDS = ["uniqueid", "incident_num", "officer_id", "subject_id"]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RAW_FIELDS])

# A landed feed row: the record plus its delivery position and run.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("run_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        *RAW_SCHEMA.fields,
    ]
)

CALENDAR_FIELDS = [
    "incident_date",
    "incident_time",
    "incident_year",
    "incident_month",
    "day_of_week",
    "hour_of_day",
]

# Columns of a cleaned record, as the loader receives it.
CLEAN_FIELDS = [
    "uniqueid",
    "incident_num",
    "incident_type",
    "precinct",
    "sector",
    "beat",
    "officer_id",
    "subject_id",
    "subject_race",
    "subject_gender",
    *CALENDAR_FIELDS,
    "incident_type_raw",
    "force_level",
    "force_level_label",
]

# Fact table columns, in stored order.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("uniqueid", T.StringType(), False),
        T.StructField("incident_num", T.StringType(), False),
        T.StructField("type_id", T.LongType(), False),
        T.StructField("incident_date", T.DateType()),
        T.StructField("incident_time", T.StringType()),
        T.StructField("incident_year", T.LongType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("precinct_id", T.LongType()),
        T.StructField("sector_id", T.LongType()),
        T.StructField("beat", T.StringType()),
        T.StructField("officer_id", T.StringType(), False),
        T.StructField("subject_id", T.StringType(), False),
        T.StructField("race_id", T.LongType()),
        T.StructField("gender_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
FACT_FIELDS = [f.name for f in FACT_SCHEMA.fields]

# Audit log of refresh runs.
UPDATE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType(), False),
        T.StructField("run_timestamp", T.TimestampType()),
        T.StructField("records_fetched", T.LongType()),
        T.StructField("records_new", T.LongType()),
        T.StructField("records_updated", T.LongType()),
        T.StructField("errors", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
UPDATE_LOG_FIELDS = [f.name for f in UPDATE_LOG_SCHEMA.fields]
