"""Flight tracks in fewer positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.functions.geo import EARTH_RADIUS_KM
from flightlake.operators.cleaning import distinct_fetch_rows
from flightlake.session import shuffle_partitions

TOLERANCE_KM = 10.0
CELLS = 1 << 16    # distances worked out at once, unless a single track has more


def distances_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    one, other = np.radians(lat1), np.radians(lat2)
    a = np.sin((other - one) / 2) ** 2 + np.cos(one) * np.cos(other) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    a = np.clip(a, 0, 1)
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def fewest_positions(seconds: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, tolerance: float) -> list[int]:
    """The fewest positions that keep all others within ``tolerance`` km of an even flight between them."""
    return fewest_of_each(seconds[None], latitude[None], longitude[None], tolerance)[0]


def fewest_of_each(seconds: np.ndarray, latitude: np.ndarray, longitude: np.ndarray, tolerance: float) -> list[list[int]]:
    """The same for many tracks of one length, a row each.

    ``left[:, i]`` is the least number of steps from position i to the last one. A step
    may only skip positions that lie close enough to it. Of equally short ways, the
    one with the earlier next position is taken.
    """
    tracks, size = seconds.shape
    if size <= 2:
        return [list(range(size)) for _ in range(tracks)]
    most = max(1, CELLS // size ** 2)
    if tracks > most:
        return [kept for at in range(0, tracks, most) for kept in fewest_of_each(
            *(column[at:at + most] for column in (seconds, latitude, longitude)), tolerance)]
    left, following = np.zeros((tracks, size), np.int64), np.zeros((tracks, size), np.int64)
    for i in range(size - 2, -1, -1):
        ends = np.arange(i + 1, size)
        one = slice(i, i + 1)
        share = (seconds[:, None, ends] - seconds[:, one, None]) / (seconds[:, ends] - seconds[:, one])[:, :, None]
        east = (longitude[:, ends] - longitude[:, one]) % 360
        east = np.where(east > 180, east - 360, east)[:, :, None]
        off = distances_km(latitude[:, one, None] + share * (latitude[:, ends] - latitude[:, one])[:, :, None],
                           longitude[:, one, None] + share * east, latitude[:, None, ends], longitude[:, None, ends])
        possible = ((off <= tolerance) | (ends >= ends[:, None])).all(2)
        steps = np.where(possible, left[:, ends], size)
        following[:, i] = ends[steps.argmin(1)]
        left[:, i] = steps.min(1) + 1
    found = []
    for after in following.tolist():
        kept = [0]
        while kept[-1] < size - 1:
            kept.append(after[kept[-1]])
        found.append(kept)
    return found


def simplified_tracks(flights: DataFrame, tolerance: float = TOLERANCE_KM) -> DataFrame:
    """Per flight, the fewest of its positions that show its path to within ``tolerance`` km.

    A dropped position lies that close to where the flight would have been at that
    moment, moving evenly between the positions kept around it. A track has at most
    one position per fetch. Many tracks reach Python at once, and only the numbers of
    the kept positions come back.
    """
    position = F.struct("snapshot_ts", "latitude", "longitude")
    tracks = (distinct_fetch_rows(flights, ["latitude", "longitude"])
              .filter("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
              .groupBy("flight_id").agg(F.array_sort(F.collect_list(position)).alias("track"))
              .repartition(shuffle_partitions(flights.sparkSession), "flight_id"))

    @F.arrow_udf("array<int>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for seconds, latitude, longitude in batches:
            sizes = seconds.value_lengths().to_numpy()
            starts = np.cumsum(sizes) - sizes
            columns = [column.flatten().to_numpy() for column in (seconds, latitude, longitude)]
            kept = [[]] * len(sizes)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                places = starts[rows][:, None] + np.arange(size)
                for row, found in zip(rows.tolist(), fewest_of_each(*(column[places] for column in columns), tolerance), strict=True):
                    kept[row] = found
            yield pa.array(kept, pa.list_(pa.int32()))

    seconds = F.transform("track", lambda p: F.unix_micros(p["snapshot_ts"]) / 1e6)
    return (tracks.withColumn("kept", keep(seconds, F.col("track.latitude"), F.col("track.longitude")))
            .select("flight_id", F.explode(F.transform("kept", lambda i: F.get("track", i))).alias("position"))
            .select("flight_id", "position.*"))
