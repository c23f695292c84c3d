"""Column names, declared schemas and allow-lists of the booking data model."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 business columns of a booking, in the order of the raw extracts.
BUSINESS_COLUMNS: list[str] = [
    "num_passengers",
    "sales_channel",
    "trip_type",
    "purchase_lead",
    "length_of_stay",
    "flight_hour",
    "flight_day",
    "route",
    "booking_origin",
    "wants_extra_baggage",
    "wants_preferred_seat",
    "wants_in_flight_meals",
    "flight_duration",
    "booking_complete",
]

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("num_passengers", T.IntegerType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("trip_type", T.StringType()),
        T.StructField("purchase_lead", T.IntegerType()),
        T.StructField("length_of_stay", T.IntegerType()),
        T.StructField("flight_hour", T.IntegerType()),
        T.StructField("flight_day", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("booking_origin", T.StringType()),
        T.StructField("wants_extra_baggage", T.IntegerType()),
        T.StructField("wants_preferred_seat", T.IntegerType()),
        T.StructField("wants_in_flight_meals", T.IntegerType()),
        T.StructField("flight_duration", T.DoubleType()),
        T.StructField("booking_complete", T.IntegerType()),
    ]
)

# The feed adds three columns in front of the business columns.
FEED_COLUMNS: list[str] = ["attempt_id", "captured_at", "received_at"]

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        *BUSINESS_SCHEMA.fields,
    ]
)

# Derived features, in the order they are added.
FEATURE_COLUMNS: list[str] = [
    "is_last_minute_booking",
    "is_weekend_flight",
    "total_extras_selected",
    "route_popularity",
    "is_long_haul",
]

FEATURED_SCHEMA = T.StructType(
    [
        *BUSINESS_SCHEMA.fields,
        T.StructField("is_last_minute_booking", T.IntegerType()),
        T.StructField("is_weekend_flight", T.IntegerType()),
        T.StructField("total_extras_selected", T.IntegerType()),
        T.StructField("route_popularity", T.LongType()),
        T.StructField("is_long_haul", T.IntegerType()),
    ]
)

FEATURED_COLUMNS: list[str] = [f.name for f in FEATURED_SCHEMA.fields]

INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("detected_at", T.StringType()),
        T.StructField("route", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("issue_type", T.StringType()),
        T.StructField("observed_rate", T.DoubleType()),
        T.StructField("baseline_rate", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("estimated_lost_bookings", T.DoubleType()),
        T.StructField("severity", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

INCIDENT_COLUMNS: list[str] = [f.name for f in INCIDENT_SCHEMA.fields]

# Allowed values of the categorical columns.
SALES_CHANNELS = ["Internet", "Mobile"]
TRIP_TYPES = ["RoundTrip", "OneWay", "CircleTrip"]
FLIGHT_DAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
CATEGORY_ALLOWED: dict[str, list[str]] = {
    "sales_channel": SALES_CHANNELS,
    "trip_type": TRIP_TYPES,
    "flight_day": FLIGHT_DAYS,
}

# Columns that must not hold negative values.
NON_NEGATIVE_COLUMNS = [
    "purchase_lead",
    "length_of_stay",
    "flight_duration",
    "num_passengers",
    "flight_hour",
]

# 0/1 columns.
BINARY_COLUMNS = [
    "wants_extra_baggage",
    "wants_preferred_seat",
    "wants_in_flight_meals",
    "booking_complete",
]

# Defaults of the route diagnosis.
MIN_BOOKINGS = 50
SIGNIFICANCE_LEVEL = 0.05
