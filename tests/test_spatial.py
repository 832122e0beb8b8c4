"""Tests for spatial and graph operators against brute-force results on sparse, dense and degenerate networks."""

import random

import numpy as np
import pytest

from skyledger.analytics.network import (
    cluster_stations_by_site,
    find_station_neighbours,
)
from skyledger.operators.components import connected_components
from skyledger.operators.frames import create_small_dataframe
from tests.builders import make_metadata, collect_rows

DEGREES_PER_KM = 180 / (np.pi * 6371)


def generate_cluster_points(rng, count, latitude, longitude, spread_km):
    def jitter():
        return rng.uniform(-spread_km, spread_km) * DEGREES_PER_KM

    return [
        (min(latitude + jitter(), 90), (longitude + jitter() + 180) % 360 - 180)
        for _ in range(count)
    ]


def generate_diagonal_points(count, offset_km):
    return [
        (
            step * 12 * DEGREES_PER_KM / count,
            (step * 12 / count + offset_km * np.sqrt(2)) * DEGREES_PER_KM,
        )
        for step in range(count)
    ]


NETWORK_GENERATORS = {
    "uneven clusters": lambda rng: (
        generate_cluster_points(rng, 200, 45, 7, 150)
        + generate_cluster_points(rng, 300, 45, 7, 3)
        + generate_cluster_points(rng, 200, 45.1, 7.1, 0.002)
    ),
    "date line and pole": lambda rng: (
        generate_cluster_points(rng, 150, -5, 180, 60)
        + [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(150)]
        + [(90.0, 10.0), (90.0, -70.0), (-5.0, 180.0), (-5.0, -180.0)]
    ),
    "a third on one spot": lambda rng: [(0.0, 0.0)] * 150
    + [(-0.0, 0.0)]
    + generate_cluster_points(rng, 300, 0, 0, 80),
    "dense rows just too far apart": lambda _: generate_diagonal_points(300, 0)
    + generate_diagonal_points(300, 10.02),
    "dense rows with one bridge": lambda _: generate_diagonal_points(300, 0)
    + generate_diagonal_points(300, 10.02)
    + generate_diagonal_points(300, 9.999)[131:132],
}


@pytest.fixture(params=NETWORK_GENERATORS)
def places(request):
    rng = random.Random(5)
    points = NETWORK_GENERATORS[request.param](rng)
    rng.shuffle(points)
    return {f"S{i:04}": point for i, point in enumerate(points)}


def pairwise_haversine_distances(coordinates):
    latitude, longitude = np.radians(list(coordinates.values())).T
    longitude_term = (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude[:, None] - longitude) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.sin((latitude[:, None] - latitude) / 2) ** 2 + longitude_term)
        )
    )


def smallest_reachable(adjacency):
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels


def test_nearest_neighbours_match_brute_force(spark, places):
    ids = list(places)
    distances = pairwise_haversine_distances(places)
    neighbours_by_station = {station: [] for station in ids}
    for row in (
        find_station_neighbours(make_metadata(spark, places))
        .orderBy("rank_no")
        .collect()
    ):
        neighbours_by_station[row.station_id].append(row)

    for i, station in enumerate(ids):
        nearest_indices = [
            j for j in np.argsort(distances[i].round(9), kind="stable") if j != i
        ]
        expected = [j for j in nearest_indices[:8] if distances[i, j] <= 50]
        assert [row.neighbour_id for row in neighbours_by_station[station]] == [
            ids[j] for j in expected
        ]
        assert [
            row.distance_km for row in neighbours_by_station[station]
        ] == pytest.approx(distances[i, expected], abs=1e-8)


def test_site_clusters_match_brute_force(spark, places):
    ids = list(places)
    labels = smallest_reachable(pairwise_haversine_distances(places) <= 10)
    expected = {
        (station, ids[label], (labels == label).sum())
        for station, label in zip(ids, labels)
    }
    invalid_coordinates = {
        "marker": (-999.9, -999.9),
        "no latitude": (None, 0.0),
        "not a number": (float("nan"), 0.0),
    }
    expected |= {(station, station, 1) for station in invalid_coordinates}
    assert collect_rows(
        cluster_stations_by_site(make_metadata(spark, places | invalid_coordinates))
    ) == dict.fromkeys(expected, 1)


def test_connected_components_on_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *[(399, leaf) for leaf in range(300, 400)]]
    edges += [
        (rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)
    ] * 2
    adjacency = np.eye(700, dtype=bool)
    adjacency[tuple(zip(*edges))] = True

    components_df = connected_components(
        create_small_dataframe(spark, edges, "a int, b int")
    )

    expected = [
        (node, root)
        for node, root in enumerate(smallest_reachable(adjacency | adjacency.T))
        if node != root
    ]
    assert collect_rows(components_df) == dict.fromkeys(expected, 1)
