"""Test iterative jobs against reference solutions, using synthetic rows."""

import math
import random
from unittest.mock import patch

import numpy as np
import pytest

from cellfolio.functions.geo import EARTH_RADIUS_M
from cellfolio.models.latency_effects import estimate_latency_factors
from cellfolio.radio.site_plan import plan_sites
from cellfolio.sources.layouts import HTTP, MEASUREMENTS
from cellfolio.storage.workspace import materialise
from tests.support import get_executed_plan, create_source_df, collect_sorted_rows


def test_latency_factors_match_closed_form_ridge_regression(spark):
    rng = random.Random(1)
    requests = [
        (cell, rng.choice([0, cell % 7, rng.randrange(9)]))
        for cell in rng.choices(range(12), k=3_000)
    ]
    latencies = [
        round(rng.lognormvariate(4 + cell / 10 + host / 4, 0.5))
        for cell, host in requests
    ]
    rows = [
        {
            "eci": f"{cell:02d}",
            "host": f"H{host}:80",
            "first_packet_latency": str(latency),
        }
        | {"http_status": "200"}
        for (cell, host), latency in zip(requests, latencies)
    ]
    invalid_overrides = [
        {"http_status": "400"},
        {"first_packet_latency": "1e999"},
        {"eci": ""},
        {"host": None},
    ]
    result = estimate_latency_factors(
        create_source_df(
            spark, HTTP, *rows, *(rows[0] | override for override in invalid_overrides)
        )
    )

    design = np.zeros((len(requests), 21))
    for row, (cell, host) in zip(design, requests):
        row[[cell, 12 + host]] = 1
    centred_log_latency = np.log(latencies) - np.log(latencies).mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(21), design.T @ centred_log_latency
    )
    _, _, counts, raw_factors, factors = zip(*collect_sorted_rows(result))
    assert list(counts) == design.sum(0).tolist()
    assert raw_factors == pytest.approx(
        np.exp(design.T @ centred_log_latency / design.sum(0))
    )
    assert factors == pytest.approx(np.exp(effects), rel=5e-4)


def test_site_plan_matches_sequential_greedy_selection(spark):
    rng = random.Random(2)
    weak_counts = {
        (104_990 + rng.randrange(40), 28_000 + rng.randrange(25)): rng.randrange(4)
        for _ in range(160)
    }
    rows = [
        {"longitude": f"{x / 1000:.3f}", "latitude": f"{y / 1000:.3f}", "s_rsrp": rsrp}
        for (x, y), count in weak_counts.items()
        for rsrp in ["-115", *["-116"] * count]
    ]

    def haversine_metres(*squares):
        (lon, lat), (other_lon, other_lat) = np.radians(
            (np.array(squares) + 0.5) / 1000
        )
        lon_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
        )
        return (
            2
            * EARTH_RADIUS_M
            * math.asin(math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
        )

    coverage = {
        site: [
            square for square in weak_counts if haversine_metres(site, square) <= 500
        ]
        for site in sorted(weak_counts)
    }
    expected = []
    while (
        max(
            (
                gains := {
                    site: sum(map(weak_counts.get, coverage[site])) for site in coverage
                }
            ).values()
        )
        >= 10
    ):
        site = max(gains, key=gains.get)
        expected.append((len(expected) + 1, *site, gains[site]))
        weak_counts |= dict.fromkeys(coverage[site], 0)
    plan = plan_sites(create_source_df(spark, MEASUREMENTS, *rows))
    assert (
        len(expected) > 8
        and collect_sorted_rows(plan, "rank_no", "grid_x", "grid_y", "gain") == expected
    )


def make_weak_signal_rows(longitude, latitude, count):
    return [{"longitude": longitude, "latitude": latitude, "s_rsrp": "-116"}] * count


def test_candidate_sites_are_not_broadcast_even_when_small_on_disk(spark):
    rows = [
        *make_weak_signal_rows("105.000", "28.000", 6),
        *make_weak_signal_rows("105.001", "28.000", 6),
    ]
    with patch(
        "cellfolio.radio.site_plan.materialise", wraps=materialise
    ) as materialise_spy:
        sites = plan_sites(create_source_df(spark, MEASUREMENTS, *rows))
    executed_plans = "".join(
        get_executed_plan(call.args[0]) for call in materialise_spy.call_args_list
    )
    assert collect_sorted_rows(sites) == [(105_000, 28_000, 1, 12)]
    assert "Join" in executed_plans and "Broadcast" not in executed_plans


def test_site_plan_handles_all_hemispheres_poles_and_antimeridian(spark):
    rows = [
        *make_weak_signal_rows("179.9995", "-17", 7),
        *make_weak_signal_rows("-180", "-17", 7),
        *make_weak_signal_rows("-0.0005", "0.0005", 6),
        *make_weak_signal_rows("-0.0005", "-0.0005", 6),
        *make_weak_signal_rows("0.0005", "-0.0015", 1),
        *make_weak_signal_rows("20", "-90", 5),
        *make_weak_signal_rows("-70", "-90", 5),
        *make_weak_signal_rows("180", "90", 10),
        *make_weak_signal_rows("105", "28", 9),
    ]
    plan = plan_sites(create_source_df(spark, MEASUREMENTS, *rows))
    assert collect_sorted_rows(plan, "rank_no", "grid_x", "grid_y", "gain") == [
        (1, -180_000, -17_000, 14),
        (2, -1, -1, 13),
        (3, -70_000, -90_000, 10),
        (4, 180_000, 90_000, 10),
    ]
