"""Column lists and declared schemas of the raw tables and derived datasets."""

from pyspark.sql import types as T

# The 17 hourly weather measures, in the dataset's column order.
MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "precipitation",
    "rain",
    "snowfall",
    "weather_code",
    "cloud_cover",
    "cloud_cover_low",
    "cloud_cover_mid",
    "cloud_cover_high",
    "visibility",
    "pressure_msl",
    "surface_pressure",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
]

ORIGIN_PREFIX = "origin_wx_"
DEST_PREFIX = "dest_wx_"

# The 37 on-time archive columns, in source order, with their landed types.
FLIGHT_SOURCE_FIELDS = [
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.StringType()),
    ("Reporting_Airline", T.StringType()),
    ("DOT_ID_Reporting_Airline", T.LongType()),
    ("IATA_CODE_Reporting_Airline", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("OriginState", T.StringType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("DestState", T.StringType()),
    ("CRSDepTime", T.StringType()),
    ("DepTime", T.StringType()),
    ("DepDelay", T.DoubleType()),
    ("DepDel15", T.DoubleType()),
    ("CRSArrTime", T.StringType()),
    ("ArrTime", T.StringType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDel15", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("CancellationCode", T.StringType()),
    ("Diverted", T.DoubleType()),
    ("CRSElapsedTime", T.DoubleType()),
    ("ActualElapsedTime", T.DoubleType()),
    ("AirTime", T.DoubleType()),
    ("Distance", T.DoubleType()),
    ("DistanceGroup", T.IntegerType()),
    ("CarrierDelay", T.DoubleType()),
    ("WeatherDelay", T.DoubleType()),
    ("NASDelay", T.DoubleType()),
    ("SecurityDelay", T.DoubleType()),
    ("LateAircraftDelay", T.DoubleType()),
]
FLIGHT_SOURCE_COLUMNS = [name for name, _ in FLIGHT_SOURCE_FIELDS]
CLOCK_COLUMNS = ["CRSDepTime", "DepTime", "CRSArrTime", "ArrTime"]

LANDED_FLIGHTS = T.StructType(
    [T.StructField("flight_id", T.LongType())]
    + [T.StructField(n, t) for n, t in FLIGHT_SOURCE_FIELDS]
    + [T.StructField("archive", T.StringType())]
)

WEATHER = T.StructType(
    [T.StructField("airport", T.StringType()), T.StructField("time", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("fetched_at", T.TimestampNTZType())]
)

FORECAST_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("airport", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("flight_num", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("dep_date", T.StringType()),
        T.StructField("dep_time", T.StringType()),
    ]
)
REQUEST_FIELDS = ["carrier", "flight_num", "origin", "dest", "dep_date", "dep_time"]

CONTRIBUTION = T.StructType(
    [T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType())]
)

SCORE_LOG = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("flight_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("cancel_probability", T.DoubleType()),
        T.StructField("delay_probability", T.DoubleType()),
        T.StructField("contributions", T.ArrayType(CONTRIBUTION)),
    ]
)

AIRPORTS = T.StructType(
    [
        T.StructField("iata", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("tz", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

CARRIERS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("dot_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

HOLIDAYS = T.StructType(
    [T.StructField("holiday", T.DateType()), T.StructField("profile", T.StringType())]
)

WEATHER_MANIFEST = T.StructType(
    [
        T.StructField("airport", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "flights": LANDED_FLIGHTS,
    "weather": WEATHER,
    "forecast_payloads": FORECAST_PAYLOADS,
    "requests": REQUESTS,
    "score_log": SCORE_LOG,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
    "holidays": HOLIDAYS,
    "weather_manifest": WEATHER_MANIFEST,
}

LABELS = ["target_cancelled", "target_delayed", "target_delay_minutes"]

# Feature names of the model input. Numeric features are sorted by code point
# when assembled; the categoricals follow in this order.
CATEGORICAL_FEATURES = ["Origin", "Dest", "Reporting_Airline", "time_block"]
FLIGHT_NUMERIC_FEATURES = [
    "CRSElapsedTime",
    "DayOfWeek",
    "DayofMonth",
    "Distance",
    "Month",
    "Quarter",
    "arr_hour",
    "dep_hour",
    "dep_minute",
    "is_holiday",
    "is_weekend",
]
DERIVED_WEATHER_FEATURES = [
    "temp_dew_spread",
    "adverse_wx",
    "tstorm",
    "total_precip",
    "low_ceiling",
    "low_vis",
]
WEATHER_FEATURES = MEASURES + DERIVED_WEATHER_FEATURES
NUMERIC_FEATURES = sorted(
    FLIGHT_NUMERIC_FEATURES
    + [ORIGIN_PREFIX + c for c in WEATHER_FEATURES]
    + [DEST_PREFIX + c for c in WEATHER_FEATURES]
)
FEATURE_ORDER = NUMERIC_FEATURES + CATEGORICAL_FEATURES
