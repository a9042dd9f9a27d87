"""Row filters that make the feed usable for the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flightlake.functions.codes import known

FETCH_KEY = ["flight_id", "snapshot_ts"]


def clean_flights(flights: DataFrame) -> DataFrame:
    """Flights with a known origin, destination and airline code.

    Only NULL and the exact text 'N/A' remove a row; '' and unknown codes
    stay, and repeated rows stay as often as they occur. Idempotent.
    """
    return flights.filter(
        known("origin_airport_iata") & known("destination_airport_iata") & known("airline_icao"))


def clean_airlines(airlines: DataFrame) -> DataFrame:
    """Airline listing rows with a usable ICAO code, otherwise unchanged."""
    return airlines.filter(known("icao")).select("name", "code", "icao")


def distinct_fetch_rows(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flight rows with exact repeats counted once, projected to ``columns``.

    Repeats are copies of a fetch landed twice. The rows are projected to
    the fetch key (flight_id, snapshot_ts) plus ``columns`` and made
    distinct over that projection: a key-only hash aggregation that combines
    copies on each task before the shuffle and moves only the columns a
    report needs. The feed promises that rows equal in the fetch key are
    copies, so this is one row per (flight_id, snapshot_ts). Without
    ``columns`` every column is kept.
    """
    keep = flights.columns if columns is None else list(dict.fromkeys(FETCH_KEY + list(columns)))
    return flights.select(*keep).distinct()
