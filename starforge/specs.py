"""Schemas of the raw inputs and of the tables the jobs produce.

Inputs are always read with an explicit schema; schema inference is never
used, so a file whose values do not fit gives NULLs instead of a changed type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of one activity-log event, in the order the log files use.
LOG_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]
LOG_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LOG_FIELDS])

# JSON kinds each log key must hold when it is not null.
LOG_JSON_KINDS = {
    "artist": "string", "auth": "string", "firstName": "string",
    "gender": "string", "itemInSession": "integer", "lastName": "string",
    "length": "number", "level": "string", "location": "string",
    "method": "string", "page": "string", "registration": "number",
    "sessionId": "integer", "song": "string", "status": "integer",
    "ts": "integer", "userAgent": "string", "userId": "string",
}

# Typed events as staged from raw JSON lines: userId becomes an integer.
STAGED_EVENT_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(n, T.IntegerType() if n == "userId" else t)
        for n, t in LOG_FIELDS
    ]
)

# One song file of the catalogue.
CATALOGUE_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
])

# Spreadsheet-style CSV event files: the log fields except userAgent, with
# epoch times written in scientific notation and therefore read as doubles.
CSV_EVENT_SCHEMA = T.StructType([
    T.StructField(n, T.DoubleType() if n == "ts" else t)
    for n, t in LOG_FIELDS
    if n != "userAgent"
])

ARRIVAL_COLUMNS = [
    "i94yr", "i94mon", "i94cit", "i94port", "arrdate", "i94mode", "depdate", "i94visa",
]

SONGPLAY_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
    "session_id", "location", "user_agent",
]

# Warehouse-declared lengths of the staged event text columns.
STAGED_TEXT_LIMITS = {
    "artist": 500, "auth": 20, "firstName": 500, "gender": 1, "lastName": 500,
    "level": 10, "location": 500, "method": 20, "page": 500, "song": 500,
    "userAgent": 500,
}
