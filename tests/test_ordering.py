"""Tests that skew-resistant operators match a plain window, join or loop and spread hot keys across partitions."""

import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    first,
    lag,
    median,
    pmod,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from emberfit.functions import affine
from emberfit.operators import ordering, recurrence
from emberfit.operators.joins import join_lookup, join_salted
from emberfit.workspace import materialize
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows

N_ROWS = 12_000

SPAN_PARTITIONERS = {
    "by value": lambda rows: ordering.distinct_in_spans(rows.union(rows), "time"),
    "by value and key": lambda rows: ordering.distinct_in_spans(rows, "time", ["key"]),
    "by draw": lambda rows: ordering.with_draw_spans(
        rows.selectExpr("*", "time / 2e19 + 0.5 AS draw")
    ).drop("draw"),
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows have a null key, a quarter have key 1 and the rest have rare keys."""
    return spark.range(N_ROWS).selectExpr(
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 1 ELSE id % 1999 END AS key",
        "xxhash64(id) AS time",
        "id % 7 AS amount",
    )


@pytest.fixture(params=SPAN_PARTITIONERS)
def spanned(request, skewed):
    return SPAN_PARTITIONERS[request.param](skewed)


def group_window():
    return Window.partitionBy("key").orderBy("time")


def max_partition_size(rows) -> int:
    return rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_spans_are_balanced(spanned):
    assert (
        spanned.groupBy(ordering.SPAN).count().agg(F.max("count")).first()[0]
        < N_ROWS / 50
    )


def test_only_large_groups_are_split(skewed):
    spans = (
        ordering.distinct_in_spans(skewed, "time", ["key"])
        .select("key", ordering.SPAN)
        .distinct()
    )
    assert_same_rows(
        spans.groupBy("key").count().filter("count > 1").select("key"), [(None,), (1,)]
    )


def test_chained_operators_shuffle_rows_only_once(skewed, session_settings):
    session_settings({"spark.sql.adaptive.enabled": "false"})
    numbered_df = ordering.with_position(
        ordering.distinct_in_spans(skewed, "time"), ["key"], ["time"]
    )
    lagged_df = ordering.with_previous(numbered_df, ["key"], ["time"], ["position"])
    shuffles = re.findall(
        r"\d\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(lagged_df)
    )
    assert len([columns for columns in shuffles if ", amount#" in columns]) == 1


def test_small_table_is_not_over_partitioned(spark, skewed, session_settings):
    session_settings({"spark.sql.shuffle.partitions": "20000"})
    partitions = (
        ordering.distinct_in_spans(skewed, "time")
        .select(spark_partition_id())
        .distinct()
    )
    assert partitions.count() <= spark.sparkContext.defaultParallelism


def test_plan_stays_small_with_many_shuffle_partitions(
    skewed, session_settings, monkeypatch
):
    monkeypatch.setattr(ordering, "_FEWEST_ROWS_PER_PARTITION", 1)
    session_settings({"spark.sql.shuffle.partitions": "20000"})
    numbered_df = ordering.with_position(
        ordering.distinct_in_spans(skewed, "time"), ["key"], ["time"]
    )
    assert len(get_physical_plan(numbered_df)) < 100_000


def test_boundary_table_matches_inlined_boundaries_and_reuses_exchange(
    skewed, monkeypatch
):
    def build_numbered_df():
        return ordering.with_position(
            ordering.distinct_in_spans(skewed, "time"), ["key"], ["time"]
        )

    inlined = collect_rows(build_numbered_df())
    monkeypatch.setattr(ordering, "_MOST_INLINED_EDGES", 0)
    from_table = build_numbered_df()
    assert_same_rows(from_table, inlined)
    assert "ReusedExchange" in get_physical_plan(from_table)


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, skewed):
    duplicates = spark.range(N_ROWS // 2).selectExpr(
        "id * 0 AS key", "id * 0 AS time", "id * 0 AS amount"
    )
    spanned = ordering.distinct_in_spans(materialize(skewed.union(duplicates)), "time")
    assert "Union" in get_physical_plan(spanned)
    assert "Union" not in get_physical_plan(ordering.distinct_in_spans(skewed, "time"))
    assert spanned.count() == N_ROWS + 1


def test_global_row_numbering(skewed):
    numbered_df, n_rows = ordering.number_rows(
        skewed.selectExpr("string(amount) AS text", "time"), ["text", "time"]
    )
    sorted_rows = sorted(collect_rows(numbered_df))
    assert [row[-1] for row in sorted_rows] == list(range(N_ROWS)) and n_rows == N_ROWS


def test_running_total(skewed, spanned):
    result = ordering.with_running_total(
        spanned, ["key"], ["time"], "amount", "before", "total", ["time"]
    )
    expected = skewed.select(
        "*",
        F.sum("amount").over(group_window()) - col("amount"),
        F.sum("amount").over(Window.partitionBy("key")),
        first("time").over(group_window()),
    )
    assert_same_rows(
        result.select(*skewed.columns, "before", "total", "first_time"),
        collect_rows(expected),
    )


def test_with_previous_matches_lag(skewed, spanned):
    result = ordering.with_previous(spanned, ["key"], ["time"], ["amount"]).drop(
        ordering.SPAN
    )
    assert_same_rows(
        result, collect_rows(skewed.select("*", lag("amount").over(group_window())))
    )


@pytest.mark.parametrize(
    "spans_per_window", [7, 20, 4096], ids=["three levels", "two levels", "one level"]
)
def test_prefix_scans_match_window_functions_at_any_depth(
    skewed, monkeypatch, spans_per_window
):
    monkeypatch.setattr(ordering, "_SPANS_PER_WINDOW", spans_per_window)
    spanned = ordering.distinct_in_spans(skewed, "time", ["key"])
    window_args = (["key"], ["time"])
    preceding = group_window().rowsBetween(Window.unboundedPreceding, -1)
    group_aggregates = [
        F.sum("amount").over(Window.partitionBy("key")),
        first("amount").over(group_window()),
    ]
    for result, added_columns, expected in [
        (
            ordering.with_running_total(
                spanned, *window_args, "amount", "before", "total", ["amount"]
            ),
            ["before", "total", "first_amount"],
            [zeroifnull(F.sum("amount").over(preceding)), *group_aggregates],
        ),
        (
            ordering.with_previous(spanned, *window_args, ["time"]),
            ["previous_time"],
            [lag("time").over(group_window())],
        ),
        (
            ordering.with_earlier_maximum(spanned, *window_args, "time", "most"),
            ["most"],
            [F.max("time").over(preceding)],
        ),
    ]:
        assert ("_span_below" in get_physical_plan(result)) == (spans_per_window < 128)
        assert_same_rows(
            result.select(*skewed.columns, *added_columns),
            collect_rows(skewed.select("*", *expected)),
        )


@pytest.mark.parametrize(
    "collected",
    [0, 1 << 21],
    ids=["edges picked by Spark", "edges from a collected sample"],
)
def test_partitions_are_balanced(spark, monkeypatch, collected):
    monkeypatch.setattr(ordering, "_MOST_ROWS_PER_PARTITION", 2000)
    monkeypatch.setattr(ordering, "_MOST_COLLECTED_SAMPLES", collected)
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 9973) AS key", "id * id AS time"
    )
    spanned = ordering.distinct_in_spans(df, "time", ["key"])
    sizes = [
        size for _, size in collect_rows(spanned.groupBy(spark_partition_id()).count())
    ]
    assert len(sizes) == 150 and 1600 < min(sizes) <= max(sizes) < 2400


def test_span_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MOST_ROWS_PER_PARTITION", 2)
    # Only span assignment matters here, so stub out repartition to avoid launching 100,000 tasks.
    monkeypatch.setattr(type(spark.range(0)), "repartition", lambda rows, *_: rows)
    spanned = ordering.distinct_in_spans(spark.range(200_000), "id")
    assert (
        spanned.select(pmod(F.hash(ordering.SPAN), 100_000)).distinct().count() > 99_990
    )
    assert (
        ordering.with_position(spanned, [], ["id"]).filter("position = id").count()
        == 200_000
    )


def test_moving_mean_across_blocks(skewed):
    numbered_df = skewed.withColumn("position", row_number().over(group_window()) - 1)
    mean = when(
        col("position") >= 19, avg("amount").over(group_window().rowsBetween(-19, 0))
    )
    result = ordering.with_moving_mean(numbered_df, ["key"], "amount", 20, "mean")
    assert_same_rows(result, collect_rows(numbered_df.select("*", mean)))


@pytest.mark.parametrize("column", ["amount", "time"])
def test_exact_median_with_and_without_ties(skewed, column):
    expected = skewed.groupBy("key").agg(F.count("*"), median(column))
    assert_same_rows(
        ordering.exact_median(skewed, ["key"], column), collect_rows(expected)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["salted", "broadcast"])
def test_lookup_join(spark, skewed, how, broadcast_bytes):
    lookup = spark.range(1000).selectExpr("int(id) AS key", "string(id) AS text")
    result = join_lookup(skewed, lookup, ["key"], how, broadcast_bytes)
    assert_same_rows(result, collect_rows(skewed.join(lookup, "key", how)))


def test_lookup_join_spreads_hot_keys_when_it_cannot_broadcast(
    spark, skewed, session_settings
):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup = spark.range(1000).selectExpr("id AS key", "string(id) AS text")
    assert max_partition_size(skewed.join(lookup, "key", "left")) > N_ROWS / 2
    assert (
        max_partition_size(
            join_lookup(skewed, lookup, ["key"], "left", broadcast_bytes=0)
        )
        < N_ROWS / 3
    )


def test_salted_join_splits_only_hot_keys(spark, skewed, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup = spark.range(1000).selectExpr("id AS key", "array(string(id)) AS texts")
    joined_df = join_salted(skewed, lookup, ["key"], "left")
    assert_same_rows(joined_df, collect_rows(skewed.join(lookup, "key", "left")))
    partitions_per_key = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert_same_rows(
        partitions_per_key.filter("count > 1").select("key"), [(None,), (1,)]
    )
    assert join_salted(skewed.filter("false"), lookup, ["key"]).isEmpty()


@pytest.mark.parametrize("n_moves", [1, 2, 16, 17, 18, 256])
def test_affine_path_returns_point_before_each_transform(spark, n_moves):
    df = spark.range(1).withColumns(
        {"origin": affine.point(0, 1), "move": affine.affine_map(pp="1", qq="0.5")}
    )
    transforms = F.transform(
        array_repeat("move", n_moves),
        lambda transform, k: transform.withField("p0", k.cast("double")),
    )
    points = df.withColumn("moves", transforms).select(
        posexplode(affine.path("origin", "moves"))
    )
    assert_same_rows(
        points.select("pos", "col.*"),
        [(k, k * (k - 1) / 2, 0.5**k) for k in range(n_moves)],
    )


def test_multilevel_scan_matches_sequential_loop(spark, monkeypatch):
    monkeypatch.setattr(recurrence, "FAN_IN", 5)
    rng = np.random.default_rng(2)
    rows = []
    expected_starts = []
    expected_ends = []
    for key, n_steps in [(None, 300), (1, 1), (2, 40)]:
        point = np.array([key or 0.0, 1.0])
        for index in sorted(rng.choice(600, n_steps, replace=False).tolist()):
            transform = np.eye(2, 3) + rng.normal(0, 0.05, (2, 3))
            rows.append((key, index, *transform.ravel().tolist()))
            expected_starts.append((key, index, *point))
            point = transform @ [*point, 1]
        expected_ends.append((key, *point))

    coefficients = ["pp", "pq", "p0", "qp", "qq", "q0"]
    steps = spark.createDataFrame(rows, ["key", "index", *coefficients]).withColumn(
        "move", struct(*coefficients)
    )
    origin = affine.point(zeroifnull("key"), 1.0)
    scanned_df = recurrence.with_start_points(steps, ["key"], "index", 600, origin)
    assert_same_rows(scanned_df.select("key", "index", "start.*"), expected_starts)
    composed_df = recurrence.compose_transforms(
        steps, ["key"], "index", 600
    ).withColumn("origin", origin)
    assert_same_rows(
        composed_df.withColumn("end", affine.apply_map("origin", "move")).select(
            "key", "end.*"
        ),
        expected_ends,
    )


def test_affine_power_handles_zero_and_large_exponents(spark):
    counts = [0, 1, 6, 10**12]
    df = spark.createDataFrame(
        [(count,) for count in counts], "times bigint"
    ).withColumns(
        {
            "origin": affine.point(0, 1),
            "move": affine.affine_map(pp="1", p0="2", qq="0.5"),
        }
    )
    result = df.withColumn("move", affine.affine_power("move", "times")).withColumn(
        "end", affine.apply_map("origin", "move")
    )
    assert_same_rows(
        result.select("times", "end.*"),
        [(count, 2.0 * count, 0.5**count) for count in counts],
    )
