"""Test the generic operators against plain Python reference results on random, skewed data."""

import math
import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellfolio.functions.geo import EARTH_RADIUS_M, position
from cellfolio.operators import graphs, joins, ranking, timeline
from cellfolio.operators.rows import repeat_rows, make_upsert_merge
from cellfolio.operators.sessions import sessionize
from cellfolio.operators.spatial import join_within_radius
from tests.support import (
    assert_same_rows,
    create_df,
    make_datetime,
    collect_sorted_rows,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def chance():
    return random.Random(7)


def generate_timestamped_rows(rng, count, minutes=240):
    """Generate (key, timestamp) rows on whole minutes so ties and exact boundaries are common."""
    return [
        (rng.choice("aaabc"), make_datetime("22:00") + rng.randrange(minutes) * MINUTE)
        for _ in range(count)
    ]


@pytest.fixture
def sides(strained):
    keys = ["hot"] * 200 + ["warm"] * 5 + ["cold", "unmatched", None, None]
    fact_df = create_df(strained, "key string, n int", zip(keys, range(len(keys))))
    lookup_rows = [(key, str(key)) for key in ("hot", "warm", "cold", "unused", None)]
    return fact_df, create_df(strained, "key string, name string", lookup_rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(sides, how):
    fact_df, lookup_df = sides
    assert collect_sorted_rows(
        joins.join_lookup(fact_df, lookup_df, "key", how)
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("most_broadcast", [1, 2])
@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_hot_key_salting_matches_plain_join(sides, monkeypatch, how, most_broadcast):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_HOT_KEYS", most_broadcast)
    fact_df, lookup_df = sides
    hot_keys = joins.find_hot_keys(fact_df, "key")
    assert collect_sorted_rows(
        hot_keys.tag(lookup_df, "key").dropna(), "key", "_salts"
    ) == [("hot", 100), ("warm", 3)]
    salted = joins.join_salted(fact_df, lookup_df, "key", hot_keys, how)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_all_hot_keys_are_salted_regardless_of_key_count(strained):
    fact_df = strained.range(15_000).selectExpr("id % 1500 AS key")
    assert collect_sorted_rows(
        joins.find_hot_keys(fact_df, "key")
        .tag(fact_df, "key")
        .groupBy("_salts")
        .count()
    ) == [(5, 15_000)]


def test_right_join_on_hot_null_key_keeps_one_unmatched_row(strained):
    fact_df = create_df(strained, "key string, n int", [(None, n) for n in range(50)])
    lookup_df = create_df(strained, "key string, name string", [(None, "nobody")])
    joined = joins.join_salted(
        fact_df, lookup_df, "key", joins.find_hot_keys(fact_df, "key"), "right"
    )
    assert collect_sorted_rows(joined) == [(None, None, "nobody")]


@pytest.mark.parametrize(
    ("share", "descending"),
    [(Fraction(9, 10), False), (Fraction(1, 5), True), (Fraction(1), False)],
)
def test_quantile_is_exact(strained, chance, share, descending):
    groups = {
        "wide": [round(chance.gauss(0, 50), 1) for _ in range(500)],
        "narrow": [1000 + chance.randrange(20) / 100 for _ in range(70)],
        None: [3.0],
    }
    rows = [(key, value) for key, group in groups.items() for value in group]
    counts = (
        create_df(strained, "key string, value double", rows)
        .groupBy("key", "value")
        .count()
    )
    quantiles = ranking.compute_exact_quantile(
        counts, ["key"], "value", "count", share, descending
    )
    assert dict(collect_sorted_rows(quantiles)) == {
        key: sorted(group, reverse=descending)[math.ceil(share * len(group)) - 1]
        for key, group in groups.items()
    }


def test_connected_components_of_long_chain_star_and_pair(strained, chance):
    chain = chance.sample(range(60), 60)
    star, pair = list(range(100, 140)), [200, 201]
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in star)]
    edges += [(200, 201), (201, 200), (7, 7)]
    components = graphs.connected_components(
        create_df(strained, "source long, target long", edges)
    )
    members = components.groupBy("component").agg(
        F.sort_array(F.collect_list("vertex")).alias("all")
    )
    assert collect_sorted_rows(members, "all") == [(sorted(chain),), (star,), (pair,)]


@pytest.mark.parametrize("dead_end", [True, False])
def test_page_rank_matches_power_iteration(strained, chance, dead_end):
    weights = np.array([[chance.choice([0, 1, 5]) for _ in range(8)] for _ in range(8)])
    weights[:, 0], weights[:, 1] = 0, 2
    weights[7] *= not dead_end
    transition_matrix = np.array(
        [row / row.sum() if row.any() else np.full(8, 1 / 8) for row in weights]
    )
    expected = np.full(8, 1 / 8)
    for _ in range(6):
        expected = 0.15 / 8 + 0.85 * expected @ transition_matrix

    edges = [
        (src, dst, int(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    edges_df = create_df(strained, "source long, target long, weight long", edges)
    assert_same_rows(
        collect_sorted_rows(graphs.page_rank(edges_df, 6, 0.85)),
        list(enumerate(expected.tolist())),
    )


def test_sessionize_matches_sequential_scan(strained, chance):
    intervals = [
        (key, start, start + chance.choice([0, 0, 0, 3, 70]) * MINUTE)
        for key, start in generate_timestamped_rows(chance, 150, minutes=3000)
    ]
    expected = []
    for key, start, end in sorted(intervals):
        if (
            expected
            and expected[-1][0] == key
            and start - expected[-1][2] <= 10 * MINUTE
        ):
            _, session_start, session_end, count = expected.pop()
            expected.append((key, session_start, max(session_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))

    df = create_df(strained, "key string, start timestamp, end timestamp", intervals)
    assert (
        collect_sorted_rows(
            sessionize(df.withColumn("n", F.lit(1)), "key", 10 * MINUTE, "n")
        )
        == expected
    )


def test_previous_event_is_found_across_time_buckets(strained, chance):
    events = [
        (*row, chance.choice("xy")) for row in generate_timestamped_rows(chance, 200)
    ]
    sorted_events = sorted(set(events))
    expected = [
        (*event, *(previous[1:] if previous[0] == event[0] else (None, None)))
        for previous, event in zip([(None,), *sorted_events], sorted_events)
    ]
    events_df = create_df(strained, "key string, time timestamp, tag string", events)
    result = timeline.with_previous_event(events_df, "key")
    assert (
        collect_sorted_rows(
            result, "key", "time", "tag", "previous.time", "previous.tag"
        )
        == expected
    )


def test_as_of_join_matches_brute_force(strained, chance):
    anchors = generate_timestamped_rows(chance, 80)
    events = [
        (*row, chance.choice(["x", "y", None]))
        for row in generate_timestamped_rows(chance, 300)
    ]
    expected = []
    for key, time in sorted(set(anchors)):
        candidates = [
            e for e in events if e[0] == key and time - 5 * MINUTE <= e[1] <= time
        ]
        latest = min(
            candidates,
            key=lambda e: (time - e[1], e[2] or "~"),
            default=(None, None, None),
        )
        expected.append((key, time, *latest[1:]))

    matched = timeline.join_as_of(
        create_df(strained, "key string, time timestamp", anchors),
        create_df(strained, "key string, time timestamp, tag string", events),
        "key",
        5 * MINUTE,
        ["tag"],
    )
    assert (
        collect_sorted_rows(matched, "key", "time", "latest.time", "latest.tag")
        == expected
    )


@pytest.mark.parametrize("reach", [MINUTE, 25 * MINUTE])
def test_sum_events_in_range_matches_brute_force(strained, chance, reach):
    anchors = generate_timestamped_rows(chance, 80)
    events = [
        (*row, chance.randrange(5)) for row in generate_timestamped_rows(chance, 300)
    ]
    totals = timeline.sum_events_in_range(
        create_df(strained, "key string, time timestamp", anchors),
        create_df(strained, "key string, time timestamp, n long", events),
        "key",
        reach,
        ["n"],
    )
    assert collect_sorted_rows(totals) == [
        (key, time, sum(n for k, t, n in events if k == key and abs(t - time) <= reach))
        for key, time in sorted(set(anchors))
    ]


@pytest.mark.parametrize(
    ("lon", "lat", "width"), [(104, 28, 0.02), (180, 1, 0.02), (0, 89.98, 90)]
)
def test_spatial_join_finds_all_pairs_within_radius(strained, chance, lon, lat, width):
    def generate_points(name):
        coordinates = [
            (
                (lon + chance.uniform(-width, width) + 180) % 360 - 180,
                lat + chance.random() / 50,
            )
            for _ in range(60)
        ]
        lon_rad, lat_rad = np.radians(coordinates).T
        unit_vectors = np.c_[
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
        rows = [(i, *lon_lat) for i, lon_lat in enumerate(coordinates)]
        df = create_df(strained, f"{name}_no long, x double, y double", rows)
        return unit_vectors, df.select(
            f"{name}_no", position(F.col("x"), F.col("y")).alias(name)
        )

    (point_vectors, points), (place_vectors, places) = generate_points(
        "point"
    ), generate_points("place")
    chord_lengths = np.linalg.norm(point_vectors[:, None] - place_vectors[None], axis=2)
    within_radius = 2 * EARTH_RADIUS_M * np.arcsin(chord_lengths / 2) <= 500
    assert within_radius.sum() > 60
    assert collect_sorted_rows(
        join_within_radius(points, places, 500), "point_no", "place_no"
    ) == [
        (point, place)
        for point, row in enumerate(within_radius)
        for place in np.flatnonzero(row).tolist() or [None]
    ]


def test_rows_are_repeated_across_chunks(spark):
    df = create_df(
        spark, "key string, copies long", [("a", 25), ("b", 10), ("c", 1), ("d", 0)]
    )
    repeated = repeat_rows(df, "copies", chunk_rows=10)
    assert collect_sorted_rows(repeated.groupBy("key").count()) == [
        ("a", 25),
        ("b", 10),
        ("c", 1),
    ]


def test_upsert_matches_null_keys(spark):
    existing = create_df(
        spark, "key string, n int", [(None, 1), ("a", 1), ("a", 2), ("b", 1)]
    )
    updates = create_df(spark, "key string, n int", [(None, 9), ("a", 9)])
    assert collect_sorted_rows(make_upsert_merge("key")(existing, updates)) == [
        (None, 9),
        ("a", 9),
        ("b", 1),
    ]
