import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordnest import Children, fold_join, group_lists, nest_join, paged_nest_join
from recordnest.operators import groups as groups_module
from recordnest.operators import nest as nest_module
from recordnest.operators.groups import (
    SLICE_COL,
    SLICE_ROWS_CONFIG_KEY,
    OrderedGroups,
    WindowCalculation,
)
from recordnest.operators.keyed import max_row_per_key, lookup_join, top_n_per_key
from recordnest.operators.nest import nest_in_parts, unnest
from tests.support import assert_same_rows, get_final_plan, collect_rows

PARENTS = [(1, "hot")] * 40 + [(2, "a"), (2, "b"), (3, "childless"), (None, "no key")]
RNG = random.Random(1)
VALUE_POOLS = [
    [1] * 20 + [99] * 5 + [2, None],
    [None, *range(-3, 12)],
    [None, "", "b", "B"],
]
CHILDREN = [(1, 5, "copy")] * 700 + [
    tuple(map(RNG.choice, VALUE_POOLS)) for _ in range(300)
]


def expected_children(key):
    matches = [child[1:] for child in CHILDREN if key is not None and child[0] == key]
    return sorted(
        matches, key=lambda child: [(value is not None, value) for value in child]
    )


@pytest.fixture
def parents(spark):
    return spark.createDataFrame(PARENTS, "id int, label string")


@pytest.fixture
def children(spark):
    return Children(
        spark.createDataFrame(CHILDREN, "owner bigint, id int, note string"),
        "owner",
        ["id", "note"],
    )


@pytest.fixture
def shuffled_joins(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def test_nest_join_attaches_all_sorted_children_to_each_parent(
    parents, children, any_slices
):
    nested_df = nest_join(parents, "id", {"items": children})
    assert_same_rows(
        nested_df, [(key, label, expected_children(key)) for key, label in PARENTS]
    )


def test_multiple_child_lists_do_not_cause_join_fanout(parents, children, any_slices):
    nested_df = nest_join(
        parents,
        "id",
        {"ids": children.only("id"), "notes": children.only("note")},
        keep_absent=True,
    )
    assert_same_rows(
        nested_df,
        [
            (key, label, *(list(zip(*expected_children(key))) or [None, None]))
            for key, label in PARENTS
        ],
    )


def test_group_lists_keeps_orphan_keys(children, any_slices):
    assert_same_rows(
        group_lists(children, "items"),
        [(key, expected_children(key)) for key in (1, 2, 99)],
    )


@pytest.mark.parametrize("separator", ["", " · "])
def test_string_concatenation_is_independent_of_slicing(
    children, any_slices, separator
):
    grouped_df = group_lists(
        children.only("note").joined(separator), "notes", count="total"
    )
    notes = {
        key: ["null" if note is None else note for _, note in expected_children(key)]
        for key in (1, 2, 99)
    }
    expected = [
        (key, len(texts), separator.join(texts)) for key, texts in notes.items()
    ]
    assert_same_rows(grouped_df, expected)


def test_nest_join_replaces_existing_column_in_place(spark, children):
    parents_df = spark.createDataFrame(
        [(["old"], 2, "x"), (["old"], 3, "y")],
        "notes array<string>, id int, label string",
    )
    nested_df = nest_join(parents_df, "id", {"notes": children.only("note")})
    assert_same_rows(
        nested_df, [([note for _, note in expected_children(2)], 2, "x"), ([], 3, "y")]
    )


def test_unnest_returns_matched_children(parents, children):
    flattened_df = unnest(
        nest_join(parents.select("id").distinct(), "id", {"items": children}),
        "items",
        "item",
        "position",
    )
    expected = [
        (key, *indexed_child)
        for key in (1, 2)
        for indexed_child in enumerate(expected_children(key), 1)
    ]
    assert_same_rows(flattened_df, [*expected, (3, 0, None), (None, 0, None)])


def test_joining_string_key_to_numeric_key_raises_type_error(parents, children):
    with pytest.raises(TypeError, match="label:string with owner:bigint"):
        nest_join(parents, "label", {"items": children})
    with pytest.raises(TypeError):
        paged_nest_join(parents, "label", "items", children, 10)
    with pytest.raises(TypeError):
        fold_join(
            parents,
            children.rows.select(F.col("note").alias("id")),
            "id",
            {"n": F.count("*")},
        )


def test_fold_join_applies_aggregations_to_childless_parents(parents, children):
    aggregations = {
        "described": F.format_string("%d children", F.count("*")),
        "last_note": F.max("note"),
    }
    aggregated_df = fold_join(
        parents.withColumnRenamed("id", "owner"), children.rows, "owner", aggregations
    )
    notes = {
        key: [note for _, note in expected_children(key) if note is not None]
        for key, _ in PARENTS
    }
    expected = [
        (
            key,
            label,
            f"{len(expected_children(key))} children",
            max(notes[key], default=None),
        )
        for key, label in PARENTS
    ]
    assert_same_rows(aggregated_df, expected)


def test_fold_join_on_foreign_key_exposes_parent_columns_to_aggregations(
    parents, children
):
    aggregations = {
        "earlier": F.count_if(F.col("note") < F.col("parent.label")),
        "least_id": F.min("id"),
    }
    derived_columns = {"summary": F.format_string("%s: %d", "label", "earlier")}
    aggregated_df = fold_join(
        parents,
        children.rows,
        "id",
        aggregations,
        foreign_key="owner",
        sees=["label"],
        finish=derived_columns,
    )
    expected = []
    for key, label in PARENTS:
        earlier_count = sum(
            note is not None and note < label for _, note in expected_children(key)
        )
        min_id = min(
            (
                child_id
                for child_id, _ in expected_children(key)
                if child_id is not None
            ),
            default=None,
        )
        expected.append(
            (key, label, earlier_count, min_id, f"{label}: {earlier_count}")
        )
    assert_same_rows(aggregated_df, expected)


@pytest.mark.parametrize("size", [1, 7, 5000])
def test_pagination_preserves_all_children(parents, children, any_slices, size):
    expected = []
    for key in (1, 2, 3, None):
        items = expected_children(key)
        pages = [
            items[start : start + size] for start in range(0, len(items), size)
        ] or [[]]
        expected += [
            (key, page_number, len(pages), page)
            for page_number, page in enumerate(pages, 1)
        ]
    assert_same_rows(paged_nest_join(parents, "id", "items", children, size), expected)


def test_window_calculations_span_slice_boundaries(spark, any_slices):
    sizes = {"hot": 300, "cold": 3}
    df = spark.createDataFrame(
        [(key, position) for key, size in sizes.items() for position in range(size)],
        "key string, at int",
    )
    groups = OrderedGroups.of(df, "key", ["at"])
    order_col = F.col("at")
    filtered_df = df.filter(~order_col.between(100, 199))
    columns = {
        "total": WindowCalculation.offset(order_col),
        "before": WindowCalculation.previous(order_col),
        "after": WindowCalculation.following(order_col),
    }
    result_df = groups.with_running(filtered_df, columns)
    expected = []
    for key, size in sizes.items():
        padded = [
            None,
            *[position for position in range(size) if not 100 <= position <= 199],
            None,
        ]
        expected += [
            (key, padded[i], sum(padded[1:i]), padded[i - 1], padded[i + 1])
            for i in range(1, len(padded) - 1)
        ]
    assert_same_rows(result_df, expected)


def test_hot_key_is_split_into_bounded_number_of_balanced_slices(
    spark, configure, monkeypatch
):
    configure(SLICE_ROWS_CONFIG_KEY, 10)
    monkeypatch.setattr(groups_module, "MAX_SLICES", 299)
    df = spark.range(90_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    groups = OrderedGroups.of(df, "key", ["id"])
    slice_sizes = [
        size
        for _, size in collect_rows(
            groups.with_slice(groups.hot_rows(df)).groupBy(SLICE_COL).count()
        )
    ]
    assert sum(slice_sizes) == 30_000
    assert 50 < len(slice_sizes) <= 300
    assert max(slice_sizes) < 3_000


def test_hot_key_is_split_regardless_of_table_size(spark, configure, monkeypatch):
    configure(SLICE_ROWS_CONFIG_KEY, 10)
    monkeypatch.setattr(groups_module, "MAX_SLICES", 100)
    df = spark.range(2_000_000).withColumn(
        "key", F.when(F.col("id") < 300, -1).otherwise(F.col("id"))
    )
    groups = OrderedGroups.of(df, "key", ["id"])
    assert (
        groups.with_slice(groups.hot_rows(df)).select(SLICE_COL).distinct().count() > 15
    )


def test_slice_boundaries_over_broadcast_limit_use_shuffle_join(
    parents, children, thin_slices, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(groups_module, "BROADCAST_BYTES", 100)
    nested_df = nest_join(parents, "id", {"items": children})
    assert "Broadcast" not in get_final_plan(nested_df)
    assert_same_rows(
        nested_df, [(key, label, expected_children(key)) for key, label in PARENTS]
    )


@pytest.mark.parametrize(
    "shape",
    [lambda children: children, lambda children: children.only("note").listed()],
)
def test_row_size_limit_error_includes_key(
    parents, children, thin_slices, monkeypatch, shape
):
    monkeypatch.setattr(nest_module, "MAX_ROW_BYTES", 3000)
    with pytest.raises(
        Exception, match='The children of {"owner":1} do not fit in one row'
    ):
        nest_join(parents, "id", {"items": shape(children)}).collect()


def test_hot_key_parts_concatenate_to_full_list_for_each_parent(
    parents, children, thin_slices
):
    unsplit_df, parts_df = nest_in_parts(
        parents.filter(F.col("id") == 1), "id", "items", children
    )
    rows = collect_rows(
        parts_df.select(F.spark_partition_id(), "is_first", "is_last", "items")
    )
    assert unsplit_df.isEmpty()
    for partition_id in range(40):
        _, first_flags, last_flags, items = zip(
            *[row for row in rows if row[0] == partition_id]
        )
        assert len(items) > 5
        assert first_flags == last_flags[::-1] == (True, *[False] * (len(items) - 1))
        assert list(sum(items, ())) == expected_children(1)


def test_hot_key_pages_are_distributed_across_partitions(spark, configure):
    configure(SLICE_ROWS_CONFIG_KEY, 500)
    configure("spark.sql.adaptive.enabled", False)
    children = Children(
        spark.range(20_000).withColumn("owner", F.lit(1)), "owner", ["id"]
    )
    parents_df = spark.createDataFrame([(1, "a"), (1, "b")], "key int, label string")
    pages_df = paged_nest_join(parents_df, "key", "items", children, 2, whole_rows=True)
    rows = collect_rows(
        pages_df.select(F.spark_partition_id(), "label", "page", "items.id")
    )
    expected = [
        (label, page + 1, [2 * page, 2 * page + 1])
        for label in "ab"
        for page in range(10_000)
    ]
    assert_same_rows([row[1:] for row in rows], expected)
    assert max(Counter(row[0] for row in rows).values()) < len(rows) / 3


def test_orphan_hot_key_rows_are_filtered_before_shuffle(
    children, parents, thin_slices
):
    groups = children.find_groups()
    assert_same_rows(
        groups.hot_rows(children.rows).select("owner").distinct(), [(1,), (99,)]
    )
    matched_df = groups.hot_rows(
        children.rows, parents.withColumnRenamed("id", "owner")
    )
    assert_same_rows(matched_df.select("owner").distinct(), [(1,)])


def test_duplicate_hot_parent_rows_are_joined_across_partitions(
    spark, children, thin_slices, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(0, 800, 1, 8).select((F.col("id") * 0 + 2).alias("id"))
    nested_df = nest_join(duplicates_df, "id", {"items": children}).select(
        F.spark_partition_id(), F.size("items")
    )
    rows_per_partition = Counter(collect_rows(nested_df))
    assert rows_per_partition.total() == 800
    assert max(rows_per_partition.values()) <= 400


def test_nest_join_shuffles_each_input_once_without_python_udfs(spark, shuffled_joins):
    def make_df(size):
        return spark.range(size).select((F.col("id") % 50).alias("key"), "id")

    child_lists = {
        "first": Children(make_df(200), "key", ["id"]),
        "second": Children(make_df(300), "key", ["id"]),
    }
    plan = get_final_plan(nest_join(make_df(100), "key", child_lists))
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("owner", "derived", "steps"),
    [
        ("id div 4", False, ["partial_collect_list", "Exchange"]),
        ("id % 5000", False, ["Exchange", "partial_collect_list"]),
        ("id div 4", True, ["Exchange", "partial_collect_list"]),
    ],
)
def test_map_side_aggregation_applies_only_to_colocated_children(
    spark, configure, owner, derived, steps
):
    configure(SLICE_ROWS_CONFIG_KEY, 50)
    df = spark.range(0, 20_000, 1, 8).withColumn("owner", F.expr(owner))
    children = Children(
        df, "owner", ["id"], sample_from=df if derived else None, short_lists=True
    )
    assert (
        re.findall(
            "Exchange|partial_collect_list",
            get_final_plan(group_lists(children, "items")),
        )[::-1]
        == steps
    )


@pytest.mark.parametrize("slice_rows", [2, 200])
def test_scattered_children_preserve_nulls_and_duplicates(
    spark, parents, children, configure, slice_rows
):
    configure(SLICE_ROWS_CONFIG_KEY, slice_rows)
    orphans_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "100 + id % 5000", "cast(id as int)", "'orphan'"
    )
    scattered_children = Children(
        children.rows.union(orphans_df), children.key, children.fields, short_lists=True
    )
    assert scattered_children.find_groups().scattered
    nested_df = nest_join(parents, "id", {"items": scattered_children})
    assert_same_rows(
        nested_df, [(key, label, expected_children(key)) for key, label in PARENTS]
    )


def test_nest_join_handles_empty_derived_children(parents, children, any_slices):
    empty_children = Children(
        children.rows.limit(0),
        "owner",
        ["id"],
        sample_from=children.rows,
        short_lists=True,
    )
    assert_same_rows(
        nest_join(parents, "id", {"items": empty_children}),
        [(key, label, []) for key, label in PARENTS],
    )


def test_lookup_join_uses_adaptive_skew_join(spark, shuffled_joins, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 50 == 0, F.col("id")).otherwise(0)
    )
    assert "skew=true" in get_final_plan(
        lookup_join(df, df.groupBy("key").count(), "key")
    )


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(None,), (0,)], "key int")
    assert_same_rows(
        lookup_join(df, df.groupBy("key").count(), "key"), [(None, None), (0, 1)]
    )


def test_max_row_per_key_breaks_ties_by_max_of_remaining_columns(spark):
    versions = [("z", 1, 1), (None, 1, 2), ("a", 1, 2), (None, 2, None)]
    df = spark.createDataFrame(versions, "note string, id int, at int")
    assert_same_rows(max_row_per_key(df, "id", ["at"]), [("a", 1, 2), (None, 2, None)])


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(100).withColumn("key", F.col("id") % 2), "key", [F.desc("id")], 2
    )
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "Partial" in get_final_plan(top_df)
