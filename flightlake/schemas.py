"""Declared schemas of the feed tables and the archive.

Tables are always read with these schemas, never inferred, so a dirty file
cannot silently change a column's type.
"""

from pyspark.sql import types as T

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FLIGHTS = struct(
    ("flight_id", S), ("icao_24bit", S), ("latitude", D), ("longitude", D),
    ("heading", I), ("altitude", I), ("ground_speed", I), ("squawk", S),
    ("aircraft_code", S), ("registration", S), ("time", L),
    ("origin_airport_iata", S), ("destination_airport_iata", S), ("number", S),
    ("airline_iata", S), ("on_ground", I), ("vertical_speed", I), ("callsign", S),
    ("airline_icao", S), ("snapshot_ts", TS),
)

# The airport listing arrives as text in every column, coordinates included.
AIRPORTS = struct(
    ("name", S), ("iata", S), ("icao", S), ("latitude", S), ("longitude", S),
    ("country", S), ("altitude", S),
)

AIRLINES = struct(("name", S), ("code", S), ("icao", S))

COUNTRY_CODES = struct(("country", S), ("alpha2", S))
COUNTRY_ALIASES = struct(("country", S), ("alpha2", S))
COUNTRY_CONTINENTS = struct(("alpha2", S), ("continent", S))
AIRCRAFT_TYPES = struct(("aircraft_code", S), ("manufacturer", S), ("model", S), ("engine_count", I))
AIRLINE_COUNTRIES = struct(("icao", S), ("country", S))
AIRCRAFT_REGISTER = struct(("icao_24bit", S), ("operator_icao", S), ("valid_from", TS), ("valid_to", TS))
FLIGHT_SCHEDULES = struct(("flight_id", S), ("scheduled_departure", TS), ("actual_departure", TS),
                          ("scheduled_arrival", TS), ("actual_arrival", TS))
FETCH_ARRIVALS = struct(("snapshot_ts", TS), ("arrived_at", TS))

TABLES = {
    "flights": FLIGHTS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "country_codes": COUNTRY_CODES,
    "country_aliases": COUNTRY_ALIASES,
    "country_continents": COUNTRY_CONTINENTS,
    "aircraft_types": AIRCRAFT_TYPES,
    "airline_countries": AIRLINE_COUNTRIES,
    "aircraft_register": AIRCRAFT_REGISTER,
    "flight_schedules": FLIGHT_SCHEDULES,
    "fetch_arrivals": FETCH_ARRIVALS,
}

# Partition columns of every archive; strings, so '07' keeps its leading zero.
PARTITION_COLUMNS = ("snapshot_date", "snapshot_hour")
SNAPSHOT_COLUMNS = struct(("snapshot_ts", TS), ("snapshot_date", S), ("snapshot_hour", S))


def archived(schema: T.StructType) -> T.StructType:
    """Schema of an archive of ``schema``: the stamp and partition columns appended."""
    names = set(schema.fieldNames())
    extra = [f for f in SNAPSHOT_COLUMNS.fields if f.name not in names]
    return T.StructType(schema.fields + extra)


FLIGHTS_ARCHIVE = archived(FLIGHTS)
AIRPORTS_ARCHIVE = archived(AIRPORTS)
AIRLINES_ARCHIVE = archived(AIRLINES)
