"""Points on the globe that are close to many weighted locations.

Finding the best points is a k-median problem, which has no quick exact
answer. Many searches start from different random points, one per Spark task,
and the best end result is taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Widths of grid cells in degrees. The widest grid has at most 259,200 cells.
CELL_DEGREES = (0.000001, 0.01, 0.1, 0.5)
MAX_CELLS = 260_000

_NEAR_RADIANS = 1e-6


def distance_km(longitude: Column, latitude: Column, to_longitude: Column, to_latitude: Column) -> Column:
    """Great-circle distance between two points given in degrees."""
    low, high = F.radians(latitude), F.radians(to_latitude)
    half_turn = F.sin(F.radians(to_longitude - longitude) / 2)
    half_rise = F.sin((high - low) / 2)
    chord = half_rise * half_rise + F.cos(low) * F.cos(high) * half_turn * half_turn
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _vectors(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    east, north = np.radians(longitude), np.radians(latitude)
    return np.stack([np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)], axis=1)


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return 2 * np.arcsin(np.minimum(np.linalg.norm(points - centre, axis=1) / 2, 1.0))


def _towards_median(points: np.ndarray, weights: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Move ``centre`` one Weiszfeld step along the sphere, towards the weighted median of ``points``."""
    angles = _angles(points, centre)
    away = (angles > _NEAR_RADIANS) & (angles < np.pi - _NEAR_RADIANS)
    if not away.any():
        return centre
    far, weight = points[away], weights[away]
    along = far - (far @ centre)[:, None] * centre
    along /= np.linalg.norm(along, axis=1)[:, None]
    pull = weight @ along
    strength = np.linalg.norm(pull)
    # The weight that lies on the centre itself holds it back.
    free = strength - weights[~away].sum()
    if free <= 0:
        return centre
    step = free / (weight / angles[away]).sum()
    return np.cos(step) * centre + np.sin(step) * pull / strength


def search_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int, rounds: int = 60) -> tuple[np.ndarray, float]:
    """One search from a random start: ``k`` unit vectors and the summed distance to them in radians."""
    rng = np.random.default_rng(seed)
    centres = [points[rng.choice(len(points), p=weights / weights.sum())]]
    nearest = _angles(points, centres[0])
    while len(centres) < k:
        odds = weights * nearest
        total = odds.sum()
        centres.append(points[rng.choice(len(points), p=odds / total if total > 0 else None)])
        nearest = np.minimum(nearest, _angles(points, centres[-1]))
    cost = float(weights @ nearest)
    for _ in range(rounds):
        owner = np.argmin([_angles(points, centre) for centre in centres], axis=0)
        for n in range(k):
            mine = owner == n
            for _ in range(3):
                centres[n] = _towards_median(points[mine], weights[mine], centres[n])
        before, cost = cost, float(weights @ np.min([_angles(points, centre) for centre in centres], axis=0))
        if before - cost < 1e-6 * before:
            break
    return np.array(centres), cost


def nearest_sites(locations: DataFrame, k: int, starts: int = 32) -> list[tuple[float, float]]:
    """The ``k`` points ``(longitude, latitude)`` with the least mean distance found to ``locations``.

    ``locations`` has distinct ``longitude, latitude`` in degrees and a positive
    ``visits``. They are gathered in the cells of the finest grid that has at
    most ``MAX_CELLS`` occupied cells, so each search fits one task whatever
    the number of locations. With ``k`` locations or fewer, these are returned.
    """
    few = locations.select("longitude", "latitude").limit(k + 1).collect()
    if len(few) <= k:
        return sorted((row["longitude"], row["latitude"]) for row in few)

    def cell(width: float) -> list[Column]:
        return [F.round(F.col(name) / width).cast("long") for name in ("longitude", "latitude")]

    counts = locations.agg(*(F.approx_count_distinct(F.struct(*cell(width)), 0.01) for width in CELL_DEGREES)).first()
    width = next((w for w, count in zip(CELL_DEGREES, counts) if count <= MAX_CELLS), CELL_DEGREES[-1])
    across, up = cell(width)
    cells = locations.groupBy(across.alias("_x"), up.alias("_y")).agg(F.sum("visits").alias("visits"))
    searches = cells.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_x", "_y"])
        points = _vectors(frame["_x"].to_numpy() * width, frame["_y"].to_numpy() * width)
        centres, cost = search_centres(points, frame["visits"].to_numpy(dtype=float), k, int(key[0]))
        longitude = np.degrees(np.arctan2(centres[:, 1], centres[:, 0]))
        latitude = np.degrees(np.arcsin(np.clip(centres[:, 2], -1, 1)))
        return pd.DataFrame({"seed": [key[0]], "cost": [cost], "longitude": [longitude], "latitude": [latitude]})

    # A fixed number of partitions keeps the searches in tasks of their own.
    found = searches.repartition(starts, "seed").groupBy("seed").applyInPandas(
        search, "seed int, cost double, longitude array<double>, latitude array<double>"
    )
    best = found.orderBy("cost", "seed").first()
    return list(zip(best["longitude"], best["latitude"]))
