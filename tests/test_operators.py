"""Compare operators with brute-force results, with and without hot key splitting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reachline.operators import history
from reachline.operators.as_of import as_of_join, add_prior_totals_at_instants
from reachline.operators.components import find_connected_components
from reachline.operators.history import History
from reachline.operators.ranking import describe_exactly, number_rows
from reachline.operators.relational import (
    find_differing_rows,
    greatest_per_key,
    lookup_join,
)
from reachline.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.compare import assert_tables_equal, to_sorted_rows
from tests.tables import make_df

KEYS = ["busy"] * 4 + ["a", "b", "", None, None]


@pytest.fixture(params=[False, True], ids=["whole", "split"])
def is_split(request, configure):
    if request.param:
        configure(HOT_KEY_ROWS, 1)
        configure(BROADCAST_BYTES, -1)
    return request.param


def test_window_aggregates_match_brute_force(spark, is_split):
    rng = random.Random(0)
    rows = [
        (rng.choice(KEYS), t, rng.choice([None] * 40 + [-3, 1, t])) for t in range(900)
    ]
    scanned = History.of(
        make_df(spark, "k string, t int, v int", rows), ["k"], ["t"]
    ).scan(
        before=history.previous_non_null("v"),
        filled=history.forward_fill("v"),
        after=history.next_non_null("v"),
        peak=history.previous_max("v"),
        total=history.running_total("v"),
    )
    assert scanned.is_sliced == is_split

    results = scanned.rows.collect()
    assert len(results) == len(rows)
    for key, time, value, before, filled, after, peak, total in results:
        preceding = [v for k, t, v in rows if k == key and t < time and v is not None]
        following = [v for k, t, v in rows if k == key and t > time and v is not None]
        assert before == (preceding[-1] if preceding else None)
        assert filled == (before if value is None else value)
        assert after == (following[0] if following else None)
        assert peak == max(preceding, default=None)
        assert total == sum(preceding) + (value or 0)


@pytest.mark.parametrize(
    "time", ["id", "0"], ids=["spread over time", "all at one instant"]
)
def test_hot_key_is_split_into_small_window_partitions(spark, configure, time):
    configure(HOT_KEY_ROWS, 1000)
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) k", f"{time} t"
    )
    window_size = history.WindowAggregate(
        "1", "count(*) OVER ({window})", "count(*)", "0", merge="{own}"
    )
    sizes = History.of(df, ["k"], ["t"]).scan(size=window_size).rows
    assert sizes.agg(F.max("size")).first()[0] < 60_000 / 8


def test_as_of_join_matches_brute_force(spark, is_split):
    rng = random.Random(1)
    states = {
        (rng.choice(KEYS), rng.randrange(5, 60)): rng.choice([None, n])
        for n in range(40)
    }
    rows = [(n, rng.choice(KEYS), rng.choice([None, *range(60)])) for n in range(500)]
    joined = as_of_join(
        make_df(spark, "id int, k string, t int", rows),
        make_df(
            spark,
            "k string, t int, state int",
            [(*key_time, v) for key_time, v in states.items()],
        ),
        "k",
        "t",
    )

    def get_state_as_of(key, time):
        times = [
            t for k, t in states if None not in (key, time) and k == key and t <= time
        ]
        return states[key, max(times)] if times else None

    assert to_sorted_rows(joined) == [
        (n, key, time, get_state_as_of(key, time)) for n, key, time in rows
    ]


def test_interval_totals_match_brute_force(spark, is_split):
    rng = random.Random(2)
    facts = [
        (rng.choice(KEYS), rng.randrange(50), rng.randrange(-5, 20)) for _ in range(500)
    ]
    intervals = [
        (n, rng.choice(["busy", "a", "absent"]), rng.randrange(-5, 55))
        for n in range(60)
    ]
    totals = add_prior_totals_at_instants(
        make_df(spark, "id int, k string, start int", intervals),
        {"opening": col("start"), "closing": col("start") + 7},
        make_df(spark, "k string, t int, amount int", [*facts, ("busy", None, 1000)]),
        "k",
        "t",
    )
    assert to_sorted_rows(
        totals.selectExpr("id", "closing.amount - opening.amount AS total")
    ) == [
        (
            n,
            sum(
                amount for k, t, amount in facts if k == key and start <= t < start + 7
            ),
        )
        for n, key, start in intervals
    ]


def test_percentiles_match_numpy(spark, is_split):
    rng = random.Random(3)
    groups = {
        "one": [7],
        "two": [1, 2],
        "busy": [rng.randrange(40) ** 3 for _ in range(501)],
    }
    df = make_df(
        spark, "k string, v long", [(k, v) for k in groups for v in [*groups[k], None]]
    )
    summary_rows = describe_exactly(
        df, ["k"], "v", {"median": 0.5, "p90": 0.9}
    ).collect()
    assert {key: stats for key, *stats in summary_rows} == {
        key: pytest.approx(
            [len(values), np.mean(values), *np.quantile(values, [0.5, 0.9])]
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, is_split, how):
    df = make_df(
        spark, "k string, id int", [(key, n) for n, key in enumerate(KEYS * 9)]
    )
    lookup_df = make_df(
        spark, "k string, v int", [("busy", 1), ("a", 2), ("a", 3), (None, 4)]
    )
    assert_tables_equal(
        lookup_join(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how)
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(1000, numPartitions=5).selectExpr(
        "if(id % 2 = 0, 50, id % 97) AS v"
    )
    numbered = number_rows(df, [col("v")], "n")
    values = sorted(50 if n % 2 == 0 else n % 97 for n in range(1000))
    assert numbered.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered.collect()] == list(
        enumerate(values, start=1)
    )


def test_greatest_per_key_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        "k int, a int, b int",
        [(1, None, 9), (1, 0, None), (1, 0, -1), (1, 0, -1)],
    )
    assert to_sorted_rows(greatest_per_key(df, ["k"], ["a", "b"])) == [(1, 0, -1)]


def test_find_differing_rows_detects_duplicate_count_changes(spark):
    old = make_df(spark, "v int", [(1,), (2,), (2,), (None,)])
    new = make_df(spark, "v int", [(2,), (3,), (None,), (1,)])
    assert to_sorted_rows(find_differing_rows(old, new)) == [(2,), (3,)]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(60), 60)
    star = [(200, leaf) for leaf in range(100, 120)]
    edges = make_df(
        spark, "a int, b int", [*zip(chain, chain[1:]), *star, (300, 300), (200, 100)]
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 120), 200]
    ]
    assert to_sorted_rows(find_connected_components(edges)) == expected
