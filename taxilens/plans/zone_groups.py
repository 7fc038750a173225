"""Groups of pickup zones that are busy at the same times of the week.

Trips are aggregated to one row a zone: its counts in the 168 hours of the week.  A city has
some hundred zones, and these rows alone are clustered (k-means, zones weighted by their
trips, so that a group's centre is the profile of all its trips).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.cleaning import prepare_pickup_trips

WEEK = 168


def weekly_counts(trips: DataFrame, start=None, end=None) -> DataFrame:
    """``pu_location_id, counts``: kept trips by hour of the week, as an array from Monday 0:00 on."""
    hour = F.weekday("pickup_ts") * 24 + F.hour("pickup_ts")
    cells = prepare_pickup_trips(trips, start, end).groupBy("pu_location_id", hour.alias("at")).agg(F.count("*").alias("n"))
    held = F.map_from_entries(F.collect_list(F.struct("at", "n")))
    at = F.sequence(F.lit(0), F.lit(WEEK - 1))
    return (
        cells.groupBy("pu_location_id")
        .agg(held.alias("held"))
        .select("pu_location_id", F.transform(at, lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0))).alias("counts"))
    )


def _distances(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sqrt(((profiles[:, None] - centres) ** 2).sum(2))


def group_profiles(profiles: np.ndarray, weights: np.ndarray, groups: int) -> np.ndarray:
    """The group of each of some distinct profiles; none is nearer to another group's centre, no group is empty.

    The first centre is the heaviest profile, each further one the profile that adds most to the
    error so far, beyond what the chance of its trips explains.  Nothing is random.
    """
    groups = min(groups, len(profiles))
    chance = 1 - (profiles**2).sum(1)
    chosen = [int(np.argmax(weights))]
    while len(chosen) < groups:
        error = weights * _distances(profiles, profiles[chosen]).min(1) ** 2 - chance
        error[chosen] = -np.inf
        chosen.append(int(np.argmax(error)))
    group = np.full(len(profiles), -1)
    centres = profiles[chosen]
    while True:
        far = _distances(profiles, centres)
        own = np.where(group < 0, np.inf, far[np.arange(len(group)), group])
        # Equally near centres don't make a profile move, or it might move for ever.
        moved = np.where(far.min(1) < own * (1 - 1e-9), far.argmin(1), group)
        for empty in np.setdiff1d(np.arange(groups), moved):
            error = weights * far[np.arange(len(moved)), moved] ** 2
            error[np.bincount(moved, minlength=groups)[moved] == 1] = -1
            moved[np.argmax(error)] = empty
        if (moved == group).all():
            return group
        group = moved
        centres = np.stack([np.average(profiles[group == g], axis=0, weights=weights[group == g]) for g in range(groups)])


def zone_profile_groups(trips: DataFrame, groups: int = 5, start=None, end=None) -> DataFrame:
    """``pu_location_id, trips, group_no, distance`` for every zone with a kept trip.

    Groups are numbered from 1, the one with most trips first.  ``distance`` is the Euclidean
    one between the profiles (shares of the hours of the week) of the zone and of its group.
    Zones with equal profiles share a group; with fewer profiles than ``groups``, each is one.
    """
    schema = "pu_location_id bigint, trips bigint, group_no int, distance double"
    rows = sorted(map(tuple, weekly_counts(trips, start, end).collect()))
    if not rows:
        return trips.sparkSession.createDataFrame([], schema)
    counts = np.array([row[1] for row in rows], float)
    total = counts.sum(1)
    profiles, which = np.unique(counts / total[:, None], axis=0, return_inverse=True)
    which = which.ravel()
    group = group_profiles(profiles, np.bincount(which, total), groups)[which]
    held = np.bincount(group, total)
    number = np.argsort(np.argsort(-held, kind="stable")) + 1
    centres = np.stack([counts[group == g].sum(0) / held[g] for g in range(len(held))])
    distance = np.sqrt(((counts / total[:, None] - centres[group]) ** 2).sum(1))
    found = [(row[0], int(t), int(number[g]), float(d)) for row, t, g, d in zip(rows, total, group, distance)]
    return trips.sparkSession.createDataFrame(found, schema)
