"""Test operators against brute-force implementations on random rows with ties, nulls and a hot key."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from docketry.operators import pieces
from docketry.operators.business_days import (
    HORIZON_DAYS,
    business_days_within,
    nth_business_day,
    with_business_days,
)
from docketry.operators.chains import resolve_chains
from docketry.operators.combine import (
    skew_join,
    aggregate_to_rows,
    filter_without_pushdown,
)
from docketry.operators.intervals import Windows, aggregate_daily_events
from docketry.operators.sampling import (
    stratified_sample_approx,
    stratified_sample_exact,
)
from docketry.operators.sequences import with_trailing_aggregates
from docketry.operators.timeline import History, Measure, Probes, look_ahead, look_back
from tests.support import collect_sorted_rows

TIMESTAMPED_SCHEMA = "id long, key long, time timestamp_ntz"


def make_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)

    def random_timestamp() -> datetime | None:
        offset = timedelta(
            days=rng.choice([-3, -1, 0, 1, 9, 400]),
            hours=rng.choice([0, 10, 23]),
            minutes=rng.choice([0, 0, 30, 59]),
        )
        return None if rng.random() < 0.05 else datetime(1970, 1, 1) + offset

    return [
        (n, rng.choice([1] * 8 + [*range(2, 12), None]), random_timestamp())
        for n in range(count)
    ]


@pytest.fixture(params=["whole groups", "groups in pieces"])
def cutting(request, monkeypatch):
    """Run a test twice: with default settings, and with nearly every group treated as skewed."""
    if request.param == "groups in pieces":
        monkeypatch.setattr(pieces, "_SAMPLE_SHARE", 0.4)
        monkeypatch.setattr(pieces, "_CROWDED", 1)
        monkeypatch.setattr(pieces, "_is_small", lambda df: False)


@pytest.mark.usefixtures("cutting")
@pytest.mark.parametrize("ahead", [True, False])
def test_timeline_aggregates_match_brute_force(spark, ahead):
    probes = make_timestamped_rows(1, 300)
    events = make_timestamped_rows(2, 300)
    events_df = spark.createDataFrame(events, TIMESTAMPED_SCHEMA)
    measures = {
        "low": Measure("min", "id"),
        "high": Measure("max", "id"),
        "n": Measure("sum", "1"),
    }
    daily_measures = {f"daily_{name}": measure for name, measure in measures.items()}

    result_df = (look_ahead if ahead else look_back)(
        Probes(spark.createDataFrame(probes, TIMESTAMPED_SCHEMA), "key", "time", "id"),
        [
            History(events_df, "key", "time", measures, row_id="id"),
            History(events_df, "key", "time", daily_measures, by_day=True),
        ],
    )

    def aggregate_ids(ids: list[int]) -> tuple:
        return (min(ids), max(ids), len(ids)) if ids else (None, None, None)

    expected = []
    for probe_id, key, time in probes:
        key_events = [(n, t) for n, k, t in events if key and time and t and k == key]
        ids_by_time = [n for n, t in key_events if (t > time if ahead else t < time)]
        ids_by_date = [n for n, t in key_events if (t.date() >= time.date()) == ahead]
        expected.append(
            (
                probe_id,
                key,
                time,
                *aggregate_ids(ids_by_time),
                *aggregate_ids(ids_by_date),
            )
        )
    assert collect_sorted_rows(result_df) == expected


def test_range_join_matches_events_within_each_window(spark):
    rng = random.Random(3)
    events = make_timestamped_rows(4, 400)
    intervals = [
        (
            n,
            key,
            start,
            start and start + timedelta(days=rng.choice([0, 2, 12]), hours=5),
        )
        for n, key, start in make_timestamped_rows(5, 200)
    ]
    schema = "id long, key long, opens timestamp_ntz, closes timestamp_ntz"
    windows = Windows(
        spark.createDataFrame(intervals, schema), "key", "opens", "closes"
    )

    daily_events_df = aggregate_daily_events(
        spark.createDataFrame(events, TIMESTAMPED_SCHEMA), "key", "time"
    )
    result_df = (
        windows.join(daily_events_df, "time", "left")
        .groupBy("id")
        .agg({"time": "count"})
    )

    def count_event_days(key, start, end) -> int:
        event_times = [t for _, k, t in events if key and start and t and k == key]
        return len(
            {t.date() for t in event_times if start.date() <= t.date() and t <= end}
        )

    assert collect_sorted_rows(result_df) == [
        (n, count_event_days(*window)) for n, *window in intervals
    ]


def test_business_days_match_brute_force(spark):
    rng = random.Random(6)

    def random_date() -> date:
        return date(1969, 9, 1) + timedelta(days=rng.randrange(400))

    closure_starts = [(rng.randrange(3), random_date()) for _ in range(25)]
    closures = [
        (c, day, day + timedelta(days=rng.choice([0, 0, 3, 70])))
        for c, day in closure_starts
    ]
    input_rows = [
        (n, rng.randrange(4), random_date(), rng.randrange(63)) for n in range(500)
    ]

    result_df = with_business_days(
        spark.createDataFrame(input_rows, "id long, calendar int, day date, span int"),
        "day",
        spark.createDataFrame(closures, "calendar int, first_day date, last_day date"),
        "calendar",
    )

    expected = []
    for n, calendar, day, span in input_rows:
        dates = [day + timedelta(days=offset + 1) for offset in range(HORIZON_DAYS)]
        calendar_closures = [
            (first, last) for c, first, last in closures if c == calendar
        ]
        closed_days = {
            d for d in dates for first, last in calendar_closures if first <= d <= last
        }
        business_days = [d for d in dates if d.weekday() < 5 and d not in closed_days]
        count_in_span = (
            sum((d - day).days <= span for d in business_days)
            if span <= HORIZON_DAYS
            else None
        )
        first, *_, tenth = (business_days + [None] * 10)[:10]
        expected.append((n, first, tenth, count_in_span))
    exprs = (
        nth_business_day("day", 1),
        nth_business_day("day", 10),
        business_days_within("span"),
    )
    assert collect_sorted_rows(result_df, "id", *exprs) == expected


@pytest.mark.usefixtures("cutting")
@pytest.mark.parametrize("n", [1, 3, 7])
def test_trailing_aggregates_match_brute_force(spark, n):
    rng = random.Random(n)
    frequent_days = [0, 0, 0, 1, 2, 5, 5, 5]
    rows = [
        (i, rng.choice("aaab"), rng.choice([*frequent_days, i]), i * i)
        for i in range(200)
    ]
    df = spark.createDataFrame(rows, "id long, key string, day long, value long")

    result_df = with_trailing_aggregates(
        df, ["key"], "day", "day, id", n, total="sum(value)"
    )

    expected = []
    for row_id, key, day, _ in rows:
        preceding = sorted(
            (d, i, v) for i, k, d, v in rows if k == key and (d, i) < (day, row_id)
        )
        expected.append(
            (row_id, sum(v for _, _, v in preceding[-n:]) if preceding else None)
        )
    assert collect_sorted_rows(result_df, "id", "total") == expected


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    chain = {n: n + 1 for n in range(70)}
    star = dict.fromkeys(range(100, 120), 35)
    cycles = {200: 200, 201: 202, 202: 203, 203: 201, 204: 201, 205: 204}
    edges = [
        (node, target, f"n{target}") for node, target in (chain | star | cycles).items()
    ]

    edges_df = spark.createDataFrame(edges, "node long, target long, name string")
    result_df = resolve_chains(edges_df, "node", "target", ["name"])

    assert collect_sorted_rows(result_df, "node", "target", "name", "hops") == [
        *((node, 70, "n70", 70 - node) for node in chain),
        *((node, 70, "n70", 36) for node in star),
        *((node, None, None, None) for node in cycles),
    ]


def test_stratified_samples_are_uniform_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 5, 'rare', 'common') AS stratum")
    stratum_counts = {"rare": 5, "common": 19_995}

    exact_sample = collect_sorted_rows(
        stratified_sample_exact(df, "stratum", "id", 400, seed=1)
    )
    approx_sample = collect_sorted_rows(
        stratified_sample_approx(df, "stratum", "id", stratum_counts, 400, seed=1)
    )

    assert exact_sample == collect_sorted_rows(
        stratified_sample_exact(df.repartition(3), "stratum", "id", 400, seed=1)
    )
    assert exact_sample != collect_sorted_rows(
        stratified_sample_exact(df, "stratum", "id", 400, seed=2)
    )
    assert Counter(stratum for _, stratum in exact_sample) == {"rare": 5, "common": 400}
    for sample in (exact_sample, approx_sample):
        assert [n for n, _ in sample[:5]] == list(range(5))
        assert all(
            70 <= size <= 140 for size in Counter(n // 5000 for n, _ in sample).values()
        )


def test_skew_join_matches_null_keys(spark):
    df = spark.createDataFrame([(1, None), (1, "a"), (2, "a")], "n int, k string")
    lookup_df = spark.createDataFrame(
        [(None, 1, "x"), ("a", 1, "y")], "k string, n int, v string"
    )
    result_df = skew_join(df, lookup_df, ["n", "k"], "left")
    assert collect_sorted_rows(result_df) == [
        (1, "a", "y"),
        (1, None, "x"),
        (2, "a", None),
    ]


def test_filter_without_pushdown_drops_false_and_null(spark):
    assert collect_sorted_rows(
        filter_without_pushdown(spark.range(4), "nullif(id, 3) > 1")
    ) == [(2,)]


def test_aggregate_to_rows_returns_every_label_for_empty_input(spark):
    aggs_by_label = {"all": {"n": "count(*)"}, "large": {"n": "count_if(id > 5)"}}
    assert collect_sorted_rows(
        aggregate_to_rows(spark.range(0), "line", aggs_by_label)
    ) == [("all", 0), ("large", 0)]
