"""Tests that compare the generic operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pyarrow as pa
import pytest

from tallybook.operators import graphs, intervals, ordering, skew, stretches
from tests.plans import session_settings

START_DATE = date(2024, 1, 20)


def create_df(spark, column_names: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows))))
    ).repartition(5)


def collect_row_counts(df, *columns):
    return Counter(tuple(row) for row in df.selectExpr(*columns).collect())


@pytest.mark.parametrize("block", [None, "floor(value / 7)"])
def test_number_rows_across_blocks_with_weights_and_limit(spark, block):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), value, rng.randint(1, 3)) for value in range(-60, 60)]
    expected, group_sizes = [], Counter()
    for key, value, weight in rows:
        expected.append((key, value, group_sizes[key] + 1))
        group_sizes[key] += weight
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weighted_df = create_df(spark, "key value weight", rows)
        numbered_df = ordering.number_rows(
            weighted_df,
            ["key"],
            ["value"],
            block=block,
            weight="weight",
            limit="group_size / 2",
        )
    assert collect_row_counts(numbered_df, "key", "value", "position") == Counter(
        row for row in expected if row[2] <= group_sizes[row[0]] / 2
    )


def test_with_previous_row_crosses_blocks_and_groups_null_keys(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["a", "b", None]), value)
        for value in sorted(rng.sample(range(500), 120))
    ]
    expected, previous_by_key = Counter(), {}
    for key, value in rows:
        expected[key, value, previous_by_key.get(key)] += 1
        previous_by_key[key] = value
    lagged_df = ordering.with_previous_row(
        create_df(spark, "key value", rows), ["key"], ["value"], ["value DIV 20"]
    )
    assert collect_row_counts(lagged_df, "key", "value", "previous.value") == expected


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, -1, id % 50) AS key")
    salted_df = skew.with_group_totals(
        df, ["key"], "id", size=("sum", "1"), least=("min", "id")
    )
    window = "OVER (PARTITION BY key)"
    assert collect_row_counts(salted_df, "*") == collect_row_counts(
        df, "*", f"count(*) {window}", f"min(id) {window}"
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 'h\\'ot', string(nullif(id % 500, 1))) AS key"
    )
    lookup_df = df.where("id < 400").selectExpr("key", "length(key) AS size").distinct()
    hot_keys = skew.find_hot_keys(df, "key", 0.1)
    assert "h'ot" in hot_keys and len(hot_keys) <= 10
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = skew.salted_join(df, lookup_df, "key", hot_keys, "id")
        assert collect_row_counts(joined_df, "*") == collect_row_counts(
            df.join(lookup_df, "key"), "*"
        )
        assert max(collect_row_counts(joined_df, "spark_partition_id()").values()) < 600


def test_repeat_rows_distributes_large_copy_counts_across_tasks(spark):
    num_copies = 8 * skew.COPIES_PER_CHUNK + 1
    repeated_df = skew.repeat_rows(
        create_df(spark, "name copies", [("hot", num_copies), (None, 1)])
    )
    summary_df = repeated_df.selectExpr("*", "spark_partition_id() AS task").selectExpr(
        "count(*)",
        "count(DISTINCT name, copy_index)",
        "max(copy_index)",
        "count(DISTINCT task) > 2",
    )
    assert tuple(summary_df.first()) == (
        num_copies + 1,
        num_copies,
        num_copies - 1,
        True,
    )


def test_with_latest_event_returns_strict_and_inclusive_matches(spark):
    rng = random.Random(3)
    events = [
        (rng.choice("ab"), START_DATE + timedelta(rng.randrange(30))) for _ in range(15)
    ] + [("a", None)]
    probes = [
        (key, START_DATE + timedelta(offset)) for key in "abc" for offset in range(30)
    ]

    def get_latest_event_date(key, as_of):
        return max(
            (
                day
                for event_key, day in events
                if event_key == key and day and day <= as_of
            ),
            default=None,
        )

    result_df = intervals.with_latest_event(
        create_df(spark, "key day", probes),
        create_df(spark, "key at", events),
        "key",
        "day",
        "at",
    )
    assert collect_row_counts(
        result_df, "key", "day", "event_before", "event_on_or_before"
    ) == Counter(
        (
            key,
            day,
            get_latest_event_date(key, day - timedelta(1)),
            get_latest_event_date(key, day),
        )
        for key, day in probes
    )


def test_island_extends_to_max_end_of_its_intervals(spark):
    intervals_df = create_df(
        spark,
        "key first last",
        [("a", 1, 10), ("a", 2, 3), ("a", 10, 11), ("a", 12, 13), ("b", 5, 6)],
    )
    islands_df = intervals.number_islands(
        intervals_df, ["key"], "first", "last", "island"
    )
    assert collect_row_counts(islands_df, "first", "island") == Counter(
        [(1, 1), (2, 1), (10, 1), (12, 2), (5, 1)]
    )


def generate_random_intervals(spark):
    rng = random.Random(4)
    start_dates = [START_DATE + timedelta(rng.randrange(400)) for _ in range(25)]
    rows = [
        (
            rng.choice("ab"),
            day,
            day + timedelta(rng.choice([0, 1, 45])),
            rng.randint(-5, 5),
        )
        for day in start_dates
    ]
    daily_rows = [
        (key, start + timedelta(offset), offset, value)
        for key, start, end, value in rows
        for offset in range((end - start).days + 1)
    ]
    return create_df(spark, "key from_dt to_dt value", rows), daily_rows


def test_split_by_month_preserves_daily_values(spark):
    intervals_df, daily_rows = generate_random_intervals(spark)
    daily_increments = {"value": "2"}
    daily_df = stretches.explode_days(
        stretches.split_by_month(intervals_df, daily_increments), daily_increments
    )
    assert collect_row_counts(
        daily_df, "key", "month_start", "snapshot_dt", "value"
    ) == Counter(
        (key, day.replace(day=1), day, value + 2 * offset)
        for key, day, offset, value in daily_rows
    )


def test_sum_overlapping_intervals_matches_daily_sums(spark):
    intervals_df, daily_rows = generate_random_intervals(spark)
    expected_sums = Counter()
    for key, day, _, value in daily_rows:
        expected_sums[key, day] += value
    daily_df = stretches.explode_days(
        stretches.sum_overlapping_intervals(intervals_df, ["key"], value="value"), {}
    )
    assert collect_row_counts(daily_df, "key", "snapshot_dt", "value") == Counter(
        (*group_key, value) for group_key, value in expected_sums.items()
    )


def test_find_roots_handles_long_chain_and_wide_tree(spark):
    parents = (
        {node: node - 1 for node in range(1, 70)}
        | {node: 100 + node % 3 for node in range(103, 300)}
        | {101: 100}
    )
    expected = Counter()
    for node in parents:
        root, depth = node, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        expected[node, root, depth] += 1
    assert (
        collect_row_counts(
            graphs.find_roots(create_df(spark, "node parent", parents.items())),
            "node",
            "root",
            "depth",
        )
        == expected
    )


def test_connected_components_handles_shuffled_path_hub_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((node, 300) for node in range(200, 400)),
        (900, 900),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(150)]
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    components_df = graphs.connected_components(create_df(spark, "a b", edges))
    assert collect_row_counts(components_df, "node", "component") == Counter(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
