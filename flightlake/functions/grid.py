"""Cells of a three-dimensional grid around the globe, for joins by distance.

Two points at most ``reach`` km apart on the globe are at most that far apart
along each axis through its centre. So the cell of one of them is always among
those that the other reaches, also across the 180° meridian and near the poles.
Joining one side's own cells with the other side's reached cells on equality
finds every such pair, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.geo import EARTH_RADIUS_KM

CELL = ["_cell_x", "_cell_y", "_cell_z"]
# Edge of a cell, as a multiple of the reach: a point reaches 3.4 cells on average.
EDGE = 4.0
# Keeps rounding errors of the axes from hiding a pair just within reach.
MARGIN_KM = 1e-6


def _axes(lat: str, lon: str) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    return [EARTH_RADIUS_KM * axis for axis in (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))]


def _cell(km: Column, reach: float) -> Column:
    return F.floor(km / (EDGE * reach)).cast("int")


def valid_position(lat: str, lon: str) -> Column:
    """Whether both coordinates are known and on the globe."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def with_cell(df: DataFrame, lat: str, lon: str, reach: float) -> DataFrame:
    """Each row with the cell that it lies in."""
    return df.withColumns({name: _cell(axis, reach) for name, axis in zip(CELL, _axes(lat, lon))})


def with_reached_cells(df: DataFrame, lat: str, lon: str, reach: float) -> DataFrame:
    """Each row once for every cell within ``reach`` km along the axes."""
    far = reach + MARGIN_KM
    for name, axis in zip(CELL, _axes(lat, lon)):
        df = df.withColumn(name, F.explode(F.sequence(_cell(axis - far, reach), _cell(axis + far, reach))))
    return df
