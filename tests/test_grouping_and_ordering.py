import statistics
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, median, nullif, spark_partition_id

from tallycast.operators.grouping import broadcast_if_small, with_group_aggregates
from tallycast.operators.ordering import (
    clamp_to_bounds,
    exact_median,
    approx_median_bounds,
    with_rank,
)
from tallycast.schemas import create_small_df
from tests.helpers import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUPED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.integers(-2, 2) | st.integers(-500, 500),
    ),
    min_size=1,
    max_size=120,
)


def group_values_by_key(rows):
    groups = defaultdict(list)
    for group, value in rows:
        groups[group].append(value)
    return groups


def make_skewed_df(spark, num_rows=60_000):
    """Build a skewed DataFrame with a third of the rows in group 0 and the rest in groups of two."""
    return spark.range(0, num_rows, numPartitions=24).selectExpr(
        "id", "if(id % 3 = 0, 0, id DIV 3 + 1) AS team"
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@given(rows=GROUPED_VALUES)
def test_medians_match_brute_force(spark, rows):
    medians = exact_median(
        create_small_df(spark, rows, "team string, value long"),
        col("value"),
        "median",
        ["team"],
    )
    assert dict(medians.collect()) == {
        group: statistics.median(values)
        for group, values in group_values_by_key(rows).items()
    }


@given(rows=GROUPED_VALUES)
def test_ranks_match_brute_force(spark, rows):
    rows = set(rows)
    ranked = with_rank(
        create_small_df(spark, rows, "team string, value long"),
        [desc("value")],
        "rank",
        ["team"],
    )
    expected = [
        (group, value, rank)
        for group, values in group_values_by_key(rows).items()
        for rank, value in enumerate(sorted(values, reverse=True), start=1)
    ]
    assert_same_rows(ranked.collect(), expected)


def test_global_rank_and_median_are_computed_across_partitions(spark):
    df = make_skewed_df(spark)
    ranked = with_rank(df, [desc("id")], "rank")
    assert ranked.filter("rank + id != 60000").count() == 0
    assert largest_partition_share(ranked) < 0.6
    assert collect_rows(exact_median(df, col("id"), "median")) == [(29_999.5,)]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_group_aggregates_match_window_without_partition_skew(spark, broadcast_bytes):
    df = make_skewed_df(spark).withColumn("team", nullif("team", lit(5)))
    actual = with_group_aggregates(
        df, ["team"], F.sum("id").alias("total"), broadcast_bytes=broadcast_bytes
    )
    expected = df.selectExpr("*", "sum(id) OVER (PARTITION BY team)")
    assert collect_rows(actual) == collect_rows(expected)
    assert largest_partition_share(actual) < 0.25


def test_clamping_preserves_median_and_reduces_cardinality(spark):
    df = spark.range(0, 300_001, numPartitions=40).selectExpr(
        "id % 2 AS team", "exp(hash(id) / 2e8) AS value"
    )
    with_bounds = with_group_aggregates(
        df, ["team"], approx_median_bounds(col("value")).alias("bounds")
    )
    clamped = with_bounds.withColumn(
        "value", clamp_to_bounds(col("value"), col("bounds"))
    )
    assert clamped.select("value").distinct().count() < 700
    medians = exact_median(clamped, col("value"), "median", ["team"])
    assert_same_rows(
        medians.collect(), df.groupBy("team").agg(median("value")).collect()
    )


@pytest.mark.parametrize(
    ("name_length", "join"), [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcast_depends_on_byte_size_not_row_count(spark, capsys, name_length, join):
    names = spark.range(10).withColumn("name", lit("x" * name_length))
    make_skewed_df(spark).join(
        broadcast_if_small(names, broadcast_bytes=5000), "id"
    ).explain()
    assert join in capsys.readouterr().out
