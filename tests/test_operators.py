"""Tests that the generic operators return exact results and stay balanced under key skew."""

import math
import random
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct

from skyledger.operators import joins, overlaps, widening
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.numbering import number_rows, number_within
from skyledger.operators.overlaps import find_overlapping_sets, find_similar_sets
from skyledger.operators.picking import latest_per_key, top_n_per_key
from skyledger.operators.unions import union_sizes
from tests.brute_force import group_by_key
from tests.support import assert_same_rows, final_plan, collect_rows, settings

# Make a few thousand rows behave like a large table: no broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield spark


def get_max_partition_share(df, partition_col) -> float:
    sizes = Counter(value for (value,) in collect_rows(df.select(partition_col)))
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join_and_splits_hot_key(large, how):
    key_expr = "if(id % 3 = 0, 7, nullif(id % 997, 1)) AS key"
    facts_df = large.range(0, 30_000, 1, 8).selectExpr(key_expr, "id")
    totals_df = facts_df.where("NOT key <=> 2").groupBy("key").count()
    joined_df = joins.skew_join(facts_df, totals_df, "key", how)
    assert_same_rows(joined_df, facts_df.join(totals_df, "key", how))
    assert "skew=true" in final_plan(joined_df.groupBy("key").agg(F.max(struct("*"))))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_salted_join_distributes_hot_and_null_keys_without_aqe(large, how):
    facts_df = large.range(0, 60_000, 1, 4).selectExpr(
        "array(7, NULL, id)[id % 3] AS key", "id"
    )
    lookup_df = large.range(40_000).selectExpr("id DIV 2 AS key", "id AS value")
    with settings(large, {"spark.sql.adaptive.enabled": False}):
        joined_df = joins.salted_join(facts_df, lookup_df, "key", how, spread_by="id")
        assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
        assert get_max_partition_share(joined_df, spark_partition_id()) < 0.15


def test_blocked_join_distributes_hot_key_output(large, monkeypatch):
    monkeypatch.setattr(joins, "BLOCK_ROWS", 10)
    left_df = large.range(400).selectExpr("if(id < 300, 0, id) AS key", "id AS a")
    right_df = large.range(350).selectExpr("if(id < 100, 0, id) AS key", "id AS b")
    joined_df = joins.blocked_join(left_df, right_df, ["key"], spread_by="a")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_share(joined_df, spark_partition_id()) < 0.25


def test_rows_are_numbered_across_partitions_with_nulls_last(large):
    texts = [random.Random(i).choice([None, "7", "7", str(i)]) for i in range(3000)]
    numbered_df = number_rows(
        large.createDataFrame(zip(texts), "text string"), ["text"]
    )
    sorted_texts = sorted(texts, key=lambda text: (text is None, text))
    assert_same_rows(numbered_df, enumerate(sorted_texts, 1))
    assert len(numbered_df.inputFiles()) > 4


def test_number_within_distributes_skewed_group_across_tasks(large):
    rng = random.Random(5)
    rows = [
        (rng.choice([50, rng.randrange(100)]), i, rng.choice("xy")) for i in range(6000)
    ]
    rows = [(group, i, None if i % 3 == 0 else value) for group, i, value in rows]
    df = large.createDataFrame(rows, "key int, no int, value string")
    numbered_df = number_within(df, ["key"], ["no"], previous=["value"])
    expected = [
        (*row, position, prev_row and prev_row[2])
        for group in group_by_key((row[0], row) for row in rows).values()
        for position, (row, prev_row) in enumerate(zip(group, [None, *group]), 1)
    ]
    assert_same_rows(numbered_df, expected)
    assert get_max_partition_share(numbered_df, spark_partition_id()) < 0.15


def test_per_key_selection_reduces_groups_before_shuffle(spark):
    df = spark.createDataFrame(
        [(1, 1, "a"), (1, 2, None), (2, 1, "c")], ["key", "no", "value"]
    )
    assert_same_rows(latest_per_key(df, ["key"], ["no"]), [(1, 2, None), (2, 1, "c")])
    top_df = top_n_per_key(df, ["key"], ["no"], 1)
    assert_same_rows(top_df, [(1, 1, "a", 1), (2, 1, "c", 1)])
    assert "row_number(), 1, Partial" in final_plan(top_df)


def test_nearest_neighbours_handles_clustered_duplicate_and_sparse_points(spark):
    rng = random.Random(2)
    coords = [(rng.gauss(10, 0.001), rng.gauss(0, 0.001)) for _ in range(150)]
    coords += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    coords += [(float(lat), float(lon)) for lat in range(5) for lon in range(5)]
    coords += [(0.0, 0.0)] * 150 + [(1e6, 1e6), (1e6, 2e6), (-600.0, 0.0), (1e100, 0.0)]
    points = [
        (network, f"{i:03}", *coord)
        for i, coord in enumerate(coords)
        for network in (0, 1 + i % 170)
    ]
    expected = []
    for network, members in group_by_key(
        (network, rest) for network, *rest in points
    ).items():
        for name, lat, lon in members:
            candidates = sorted(
                (math.sqrt((y - lat) * (y - lat) + (x - lon) * (x - lon)), other)
                for other, y, x in members
                if other != name
            )
            expected += [
                (network, name, rank, other, dist)
                for rank, (dist, other) in enumerate(candidates[:3], 1)
            ]
    points_df = spark.createDataFrame(
        points, "net int, name string, lat double, lon double"
    )
    assert_same_rows(nearest_neighbours(points_df, ["net"], "name", 3), expected)


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return set memberships sampled from a few patterns, and each pair's exact overlap."""
    rng = random.Random(4)
    patterns = [
        [-1, -2, *rng.sample(range(60), rng.randrange(1, 14))] for _ in range(25)
    ]
    sets = [
        {e for e in rng.choice(patterns) if rng.random() < 0.75} for _ in range(150)
    ]
    members = [
        (owner, element) for owner, elements in enumerate(sets) for element in elements
    ]
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] & sets[b]
    ]
    return spark.createDataFrame(members, "owner int, element int"), pairs


@pytest.mark.parametrize("minimum", [2, 3, 6])
def test_finds_all_pairs_meeting_minimum_overlap(overlapping, minimum):
    members_df, pairs = overlapping
    assert_same_rows(
        find_overlapping_sets(members_df, minimum),
        [p for p in pairs if p[2] >= minimum],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_finds_all_pairs_meeting_jaccard_threshold(overlapping, threshold):
    members_df, pairs = overlapping
    assert_same_rows(
        find_similar_sets(members_df, threshold, 1),
        [p for p in pairs if p[3] >= threshold],
    )


def test_two_elements_common_to_all_sets_do_not_generate_candidate_pairs(spark):
    """A self-join on either element, shared by 200,000 sets, would take 20 billion comparisons."""
    members_df = spark.range(200_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, id DIV 2)) AS element"
    )
    assert find_overlapping_sets(members_df, 3).count() == 100_000


@pytest.mark.parametrize(("minimum", "short_set"), [(2, 6), (3, 8), (6, 0)])
def test_long_sets_are_matched_with_short_and_long_sets(
    overlapping, monkeypatch, minimum, short_set
):
    monkeypatch.setattr(overlaps, "SHORT_SET", short_set)
    members_df, pairs = overlapping
    assert_same_rows(
        find_overlapping_sets(members_df, minimum),
        [p for p in pairs if p[2] >= minimum],
    )


def test_set_with_half_of_all_rows_is_compared_in_full(large):
    members_df = large.range(9000).selectExpr(
        "explode(array(-1, id DIV 3)) AS owner", "id AS element"
    )
    assert_same_rows(
        find_overlapping_sets(members_df, 3),
        [(-1, i, 3, 3 / 9000) for i in range(3000)],
    )


def test_pairs_with_incidental_overlap_are_not_shuffled(large):
    """The sets are lines in a finite plane: almost all pairs intersect, but in only one point."""
    members_df = large.range(31**3).selectExpr(
        "id DIV 31 AS owner",
        "id % 31 * 31 + (id % 31 * (id DIV 961) + id DIV 31) % 31 AS element",
    )
    duplicate_set_df = members_df.where("owner = 0").selectExpr("-1L", "element")
    pairs_df = find_overlapping_sets(members_df.union(duplicate_set_df), 3)
    assert pairs_df.collect() == [(-1, 0, 31, 1.0)]
    with redirect_stdout(StringIO()) as plan:
        pairs_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()
    )
    assert max(map(float, shuffle_row_counts)) < 1.1 * 31**3


def test_union_sizes_counts_large_set_without_replicating_it(spark):
    """Set 0 has 100,000 elements and is in 50,000 unions. Each other set adds one new element."""
    large_set_df = spark.range(100_000).selectExpr("0L AS owner", "id AS element")
    small_sets_df = spark.range(1, 50_002).selectExpr(
        "id", "explode(array(id, id, -id))"
    )
    unions_df = spark.range(1, 50_002).selectExpr(
        "id AS name", "explode(array(0L, id)) AS owner"
    )
    sizes_df = union_sizes(
        large_set_df.union(small_sets_df), unions_df.where("name + owner > 1"), ["name"]
    )
    assert_same_rows(sizes_df.groupBy("size").count(), [(2, 1), (100_001, 50_000)])


def test_union_sizes_with_several_widely_used_sets(spark, overlapping):
    members_df, _ = overlapping
    rng = random.Random(6)
    union_owners = [
        (name, rng.randrange(bound)) for name in range(200) for bound in (4, 9, 150)
    ]
    sets = group_by_key(collect_rows(members_df))
    union_elements = group_by_key(
        (name, element)
        for name, owner in union_owners
        for element in sets.get(owner, [])
    )
    sizes_df = union_sizes(
        members_df, spark.createDataFrame(union_owners, "name int, owner int"), ["name"]
    )
    assert_same_rows(
        sizes_df,
        [(name, len(set(elements))) for name, elements in union_elements.items()],
    )


def test_infers_narrowest_lossless_type_for_json_fields(spark):
    cases = {
        "bags": (["2", None], "bigint", [2, None]),
        "weight": (["2", "7.5e1"], "double", [2.0, 75.0]),
        "points": (
            ["123456789012345678", "1.5"],
            "decimal(19,1)",
            [123456789012345678, 1.5],
        ),
        "huge": (["1" * 40, "1"], "string", ["1" * 40, "1"]),
        "code": (['"123"', '"0\\n7"'], "string", ["123", "0\n7"]),
        "mixed": (['"123"', "123"], "string", ['"123"', "123"]),
        "a.list": (["[1]", None], "string", ["[1]", None]),
        "paid": (["true", "false"], "boolean", [True, False]),
        "never": ([None, None], "string", [None, None]),
    }
    maps = [
        {name: case[0][i] for name, case in cases.items()} | {"ID": "5"} for i in (0, 1)
    ]
    df = spark.createDataFrame(enumerate(maps), "id int, rest map<string,string>")
    wide_df = widening.expand_map_to_columns(df, "rest")
    values = wide_df.toArrow().to_pydict()
    assert {name: (dtype, values[name]) for name, dtype in wide_df.dtypes} == {
        "id": ("int", [0, 1]),
        "ID_2": ("bigint", [5, 5]),
        **{name: case[1:] for name, case in cases.items()},
    }


def test_expands_every_field_of_high_cardinality_map(spark):
    df = spark.range(300).selectExpr("map(concat('field', id), string(id)) AS rest")
    wide_df = widening.expand_map_to_columns(df, "rest")
    assert dict(wide_df.dtypes) == {f"field{i}": "bigint" for i in range(300)}
    assert wide_df.where("field299 = 299").count() == 1


def test_salts_only_hot_keys_in_proportion_to_frequency(large):
    key_expr = "if(id % 3 = 0, -1, if(id % 15 = 1, -2, id % 9999)) AS key"
    keys_df = large.range(600_000).selectExpr(key_expr)
    buckets_df = keys_df.distinct().withColumn(
        "parts", joins.salt_buckets_per_key(keys_df, ["key"])
    )
    assert sorted(collect_rows(buckets_df.where("parts > 1"))) in (
        [(-2, 4), (-1, 32)],
        [(-2, 8), (-1, 32)],
    )
    assert joins.salt_buckets_per_key(keys_df.where("key >= 0"), ["key"]) is None
