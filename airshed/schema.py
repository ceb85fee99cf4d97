"""Declared schemas of the input tables and the observation table."""

from __future__ import annotations

from pyspark.sql import types as T

# Attributes an area carries, in output order.
AREA_ATTRIBUTES = (
    "city_ascii", "state_id", "state_name", "lat", "lng", "population", "density", "timezone",
)

# Measurement columns shared by the history file and the yearly extracts.
MEASUREMENTS = ("cbsa_code", "date", "aqi", "category", "defining_parameter", "sites_reporting")

# The fourteen observation columns, in canonical order.
OBSERVATION_COLUMNS = MEASUREMENTS + AREA_ATTRIBUTES

_ATTRIBUTE_FIELDS = [
    T.StructField("city_ascii", T.StringType()),
    T.StructField("state_id", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("density", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
]

_MEASUREMENT_FIELDS = [
    T.StructField("cbsa_code", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("defining_parameter", T.StringType()),
    T.StructField("sites_reporting", T.IntegerType()),
]

HISTORY = T.StructType([T.StructField("line_no", T.LongType())] + _MEASUREMENT_FIELDS + _ATTRIBUTE_FIELDS)

ANNUAL = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("source_year", T.IntegerType()),
    T.StructField("cbsa_name", T.StringType()),
    T.StructField("cbsa_code", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("defining_parameter", T.StringType()),
    T.StructField("defining_site", T.StringType()),
    T.StructField("sites_reporting", T.IntegerType()),
])

RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("cbsa_code", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SITE_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("cbsa_code", T.IntegerType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
])

REFRESH_SCOPE = T.StructType([
    T.StructField("cbsa_code", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

AREA = T.StructType([T.StructField("cbsa_code", T.IntegerType())] + _ATTRIBUTE_FIELDS)

OBSERVATION = T.StructType(_MEASUREMENT_FIELDS + _ATTRIBUTE_FIELDS)

# The numbered observation table (base and final snapshots).
NUMBERED_OBSERVATION = T.StructType([T.StructField("row_id", T.LongType())] + OBSERVATION.fields)

# The answer the live observation service gives for one area and day.
READING = T.StructType([
    T.StructField("AQI", T.IntegerType()),
    T.StructField("ParameterName", T.StringType()),
    T.StructField("Category", T.StructType([
        T.StructField("Number", T.IntegerType()),
        T.StructField("Name", T.StringType()),
    ])),
])
