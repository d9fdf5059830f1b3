"""Traffic forecasts and server sites on made-up traffic and places."""

from __future__ import annotations

import random
import tempfile
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from logscope.operators.places import nearest_sites

FIRST = date(2026, 3, 2)


def _history(kind: str) -> dict[tuple[str, date], int]:
    """Five weeks of visits in twelve made-up provinces."""
    rng = random.Random(kind)
    visits = {}
    for n in range(12):
        for day in range(35):
            level = 20 * (n + 1)
            if kind == "weekly":
                level *= 0.4 if day % 7 > 4 else 1.2
            if kind == "growing":
                level *= 1.02**day
            visits[f"province {n}", FIRST + timedelta(days=day)] = max(0, round(rng.gauss(level, level**0.5)))
    return visits


def _mean_km(places, sites) -> float:
    east, north = np.radians(np.array([place[:2] for place in places])).T
    to_east, to_north = np.radians(np.array(sites)).T
    cosine = np.sin(north)[:, None] * np.sin(to_north) + np.cos(north)[:, None] * np.cos(to_north) * np.cos(east[:, None] - to_east)
    weights = [place[2] for place in places]
    return float(np.average(6371 * np.arccos(np.clip(cosine, -1, 1)).min(axis=1), weights=weights))


def test_sites_are_as_close_as_the_best_pair(spark):
    """Every pair of points of a fine grid is tried; places lie on both sides of the date line."""
    rng = random.Random(5)
    places = [(rng.choice((-1, 1)) * rng.uniform(168, 180), rng.uniform(-12, 12), rng.choice((1, 1, 5, 40))) for _ in range(60)]
    grid = [(((east + 180) % 360) - 180, north) for east in range(168, 193, 2) for north in range(-12, 13, 2)]
    best = min(_mean_km(places, (a, b)) for n, a in enumerate(grid) for b in grid[:n])
    sites = nearest_sites(spark.createDataFrame(places, "longitude double, latitude double, visits long"), 2)
    assert len(sites) == 2 and _mean_km(places, sites) < best * 1.01
