"""SQL fragments shared by the reference queries of the reports.

Each report may carry a reference SQL statement (a ``*_SQL`` constant beside
its code) that states the same result over views named after the feed
tables. The statements are plain SQL accepted by DuckDB, and the test suite
compares every report with its statement. These fragments spell out, once,
the cleaning and lookup rules every statement shares.
"""

# A plain decimal with a dot, optionally signed and with an exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def degrees(col: str, limit: float) -> str:
    """SQL for text degrees read as a finite number within [-limit, limit], else NULL."""
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    raw = f"(CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN TRY_CAST({text} AS DOUBLE) END)"
    return f"(CASE WHEN abs({raw}) <= {limit} THEN {raw} END)"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6373.0) -> str:
    """SQL for the great-circle distance in km, with the haversine term clamped to [0, 1]."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    clamped = f"(CASE WHEN {a} > 1.0 THEN 1.0 WHEN {a} < 0.0 THEN 0.0 ELSE {a} END)"
    return f"({2.0 * radius} * atan2(sqrt({clamped}), sqrt(1.0 - {clamped})))"


def known(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> 'N/A')"


CLEAN_FLIGHTS = f"""clean_flights AS (
  SELECT * FROM flights
  WHERE {known('origin_airport_iata')} AND {known('destination_airport_iata')}
    AND {known('airline_icao')})"""

FETCH_ROWS = "fetch_rows AS (SELECT DISTINCT * FROM clean_flights)"

COUNTRY_LOOKUP = """country_lookup AS (
  SELECT s.country, coalesce(a.alpha2, c.alpha2) AS alpha2, k.continent
  FROM (SELECT country FROM country_aliases UNION SELECT country FROM country_codes) s
  LEFT JOIN country_aliases a ON a.country = s.country
  LEFT JOIN country_codes c ON c.country = s.country
  LEFT JOIN country_continents k ON k.alpha2 = coalesce(a.alpha2, c.alpha2))"""

CLEAN_AIRPORTS = f"""clean_airports AS (
  SELECT ap.name AS name_airport, ap.iata, ap.icao, ap.latitude, ap.longitude, ap.country,
         ap.altitude, l.continent,
         {degrees('ap.latitude', 90.0)} AS lat, {degrees('ap.longitude', 180.0)} AS lon
  FROM airports ap JOIN country_lookup l ON l.country = ap.country
  WHERE {known('ap.icao')} AND l.continent IS NOT NULL)"""

CLEAN_AIRLINES = f"clean_airlines AS (SELECT name, code, icao FROM airlines WHERE {known('icao')})"

FLIGHT_DISTANCES = f"""flight_distances AS (
  SELECT f.flight_id, f.snapshot_ts, f.aircraft_code, f.airline_icao, f.origin_airport_iata,
         f.destination_airport_iata, o.name_airport, o.continent,
         d.name_airport AS dest_airport_name,
         {haversine('o.lat', 'o.lon', 'd.lat', 'd.lon')} AS distance
  FROM fetch_rows f
  JOIN clean_airports o ON o.iata = f.origin_airport_iata
  LEFT JOIN clean_airports d ON d.iata = f.destination_airport_iata)"""

ENRICHED = """enriched AS (
  SELECT f.flight_id, f.snapshot_ts, f.aircraft_code, f.airline_icao, a.name AS airline_name,
         o.country, o.continent, d.country AS dest_country, d.continent AS dest_continent
  FROM fetch_rows f
  LEFT JOIN clean_airports o ON o.iata = f.origin_airport_iata
  LEFT JOIN clean_airlines a ON a.icao = f.airline_icao
  LEFT JOIN clean_airports d ON d.iata = f.destination_airport_iata)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


AIRPORT_CTES = (COUNTRY_LOOKUP, CLEAN_AIRPORTS)
DISTANCE_CTES = (CLEAN_FLIGHTS, FETCH_ROWS) + AIRPORT_CTES + (FLIGHT_DISTANCES,)
ENRICHED_CTES = (CLEAN_FLIGHTS, FETCH_ROWS) + AIRPORT_CTES + (CLEAN_AIRLINES, ENRICHED)
