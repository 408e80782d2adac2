"""Nest join: attach the list of matching child rows to each parent row.

Children are aggregated before the join, so joining several child tables causes no row explosion.
The join reuses the partitioning of the aggregation, so each input is shuffled once.

A list is a single value and must fit in one row (2 GB). If it cannot, an error reports the key before the
list is assembled. For such parents use :func:`recordnest.operators.fold.fold_join`, which never
builds the list, :func:`nest_in_parts` or :func:`recordnest.operators.pages.paged_nest_join`.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StructType

from recordnest.execution import materialize, run_concurrently
from recordnest.functions.rendering import LIST_SEPARATOR, NULL_TEXT
from recordnest.functions.values import all_present, estimate_min_bytes, zero_if_null
from recordnest.operators.groups import SLICE_COL, OrderedGroups
from recordnest.operators.keyed import Key, key_columns

COPIES_COL = "_copies"
MAX_ROW_BYTES = 2**31 - 1


@dataclass(frozen=True)
class Children:
    """A child table and the settings for aggregating its rows into a list per parent.

    ``key`` is the foreign key. Each child becomes a struct of ``fields``, and lists are sorted by these
    fields (nulls first), so they do not depend on input order. ``item`` optionally maps that struct to the
    output value. If ``rows`` is expensive to compute, set ``sample_from`` to a cheaper table to sample for
    hot keys; it needs the key and at least the first field. ``rows`` is then computed only once.
    ``short_lists`` hints that most parents have only a few children. It affects the plan, never the result.
    """

    rows: DataFrame
    key: Key
    fields: Sequence[str]
    item: Callable[[Column], Column] | None = None
    sample_from: DataFrame | None = None
    separator: str | None = None
    brackets: tuple[str, str] = ("", "")
    short_lists: bool = False

    def only(self, field: str) -> Self:
        """Output only ``field``; the other fields still determine the sort order."""
        return replace(self, item=lambda child: child[field])

    def rendered(self, render: Callable[..., Column], *args: object) -> Self:
        """Output ``render(record, schema, *args)`` per child, so hot keys are rendered in parallel."""
        schema = StructType([self.rows.schema[field] for field in self.fields])
        return replace(self, item=lambda child: render(child, schema, *args))

    def joined(self, separator: str = "", brackets: tuple[str, str] = ("", "")) -> Self:
        """Output one string instead of a list, joining string items with ``separator`` inside ``brackets``."""
        return replace(self, separator=separator, brackets=brackets)

    def listed(self) -> Self:
        """Output string items as a single string formatted as ``[a, b]``."""
        return self.joined(LIST_SEPARATOR, ("[", "]"))

    def find_groups(self) -> OrderedGroups:
        """Sample the children for hot keys. Array columns are excluded because their size is unbounded."""
        source_df = self.rows if self.sample_from is None else self.sample_from
        non_array_cols = {
            field.name
            for field in source_df.schema
            if not isinstance(field.dataType, ArrayType)
        }
        order_cols = list(takewhile(lambda field: field in non_array_cols, self.fields))
        return OrderedGroups.of(source_df, self.key, order_cols)

    def settled(self, groups: OrderedGroups) -> Self:
        """Drop children with null keys, and materialize expensive input that would be read more than once."""
        df = self.rows.filter(all_present(groups.keys)).select(
            *dict.fromkeys([*groups.keys, *self.fields])
        )
        return replace(
            self, rows=df if self.sample_from is None else groups.settled(df)
        )

    def count_copies(self, rows: DataFrame) -> DataFrame:
        """Collapse duplicate children into one row with a count, since slice boundaries cannot split them."""
        columns = dict.fromkeys([*key_columns(self.key), *self.fields])
        return rows.groupBy(*columns).agg(F.count("*").alias(COPIES_COL))

    def sorted_list(self) -> Column:
        """Aggregate children into a sorted list, or a joined string without brackets."""
        records = F.sort_array(F.collect_list(F.struct(*self.fields)))
        items = records if self.item is None else F.transform(records, self.item)
        return (
            items
            if self.separator is None
            else F.array_join(items, self.separator, NULL_TEXT)
        )

    def sorted_list_of_copies(self) -> Column:
        """Aggregate the output of :meth:`count_copies` into a sorted list, restoring the duplicates."""

        def get_item(run: Column) -> Column:
            return run["record"] if self.item is None else self.item(run["record"])

        def expand_to_array(run: Column) -> Column:
            return F.array_repeat(get_item(run), run[COPIES_COL].cast("int"))

        def expand_to_string(run: Column) -> Column:
            text = F.coalesce(get_item(run), F.lit(NULL_TEXT))
            repeated_text = F.repeat(
                F.concat(F.lit(self.separator), text), run[COPIES_COL].cast("int")
            )
            return F.substr(repeated_text, F.lit(len(self.separator) + 1))

        runs = F.sort_array(
            F.collect_list(F.struct(F.struct(*self.fields).alias("record"), COPIES_COL))
        )
        return self.strung_together(
            F.transform(
                runs, expand_to_array if self.separator is None else expand_to_string
            )
        )

    def strung_together(self, parts: Column) -> Column:
        """Concatenate consecutive non-empty parts into one list or joined string."""
        return (
            F.flatten(parts)
            if self.separator is None
            else F.array_join(parts, self.separator)
        )

    def finished(self, items: str, keep_absent: bool = False) -> Column:
        """Build the output column: replace null with an empty value unless ``keep_absent``, and add any brackets."""
        empty = F.array() if self.separator is None else F.lit("")
        value = F.col(items) if keep_absent else F.coalesce(items, empty)
        return (
            F.concat(F.lit(self.brackets[0]), value, F.lit(self.brackets[1]))
            if any(self.brackets)
            else value
        )


def validate_join_key_types(
    parents: DataFrame, key: Key, child_df: DataFrame, foreign_key: Key
) -> None:
    """Reject join keys that need an unsafe implicit cast, under which ``'01'`` would equal ``1``."""
    for parent_col, child_col in zip(
        key_columns(key), key_columns(foreign_key), strict=True
    ):
        parent_field = parents.schema[parent_col]
        child_field = child_df.schema[child_col]
        both_integers = isinstance(parent_field.dataType, IntegralType) and isinstance(
            child_field.dataType, IntegralType
        )
        if parent_field.dataType != child_field.dataType and not both_integers:
            raise TypeError(
                f"Cannot match the key {parent_field.simpleString()} with {child_field.simpleString()}"
            )


def _collect_cold_lists(children: Children, groups: OrderedGroups) -> DataFrame:
    """Collect the child list of each cold (non-skewed) key.

    Spark sorts each task's rows for partial aggregation before the shuffle. That helps when rows with the same key
    are co-located, but small, scattered groups yield one partial list per child, so they are repartitioned first.
    Input with ``sample_from`` is treated as scattered: the sample does not reflect its distribution, and it
    usually comes from a shuffle on another key.
    """
    cold_df = groups.cold_rows(children.rows)
    if children.short_lists and (groups.scattered or children.sample_from is not None):
        cold_df = cold_df.repartition(*groups.keys)
    return cold_df.groupBy(*groups.keys).agg(
        children.sorted_list().alias("_items"), F.count("*").alias("_count")
    )


def _collect_hot_slices(
    children: Children, groups: OrderedGroups, parents: DataFrame | None
) -> DataFrame:
    grouped = groups.by_slice(
        children.count_copies(groups.hot_rows(children.rows, parents))
    )
    return grouped.agg(
        children.sorted_list_of_copies().alias("_items"),
        F.sum(COPIES_COL).alias("_count"),
    )


def _validate_list_sizes(slices_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail and report the key if its slices exceed the row size limit. Unmerged slices can still spill to disk."""
    slice_bytes = estimate_min_bytes(
        F.col("_items"), slices_df.schema["_items"].dataType
    )
    error_message = F.format_string(
        "The children of %s do not fit in one row; page them",
        F.to_json(F.struct(*keys)),
    )
    sized_df = slices_df.withColumn(
        "_bytes", F.sum(slice_bytes).over(Window.partitionBy(*keys))
    )
    return sized_df.filter(
        F.when(F.col("_bytes") <= MAX_ROW_BYTES, True).otherwise(
            F.raise_error(error_message)
        )
    )


def _collect_child_lists(
    children: Children, groups: OrderedGroups, parents: DataFrame | None = None
) -> DataFrame:
    """Return ``_items`` and ``_count`` for each key. Hot keys missing from ``parents`` are dropped."""
    children = children.settled(groups)
    cold_df = _collect_cold_lists(children, groups)
    if not groups.has_hot:
        return cold_df
    sorted_slices = F.sort_array(F.collect_list(F.struct(SLICE_COL, "_items")))[
        "_items"
    ]
    hot_df = (
        _validate_list_sizes(
            _collect_hot_slices(children, groups, parents), groups.keys
        )
        .groupBy(*groups.keys)
        .agg(
            children.strung_together(sorted_slices).alias("_items"),
            F.sum("_count").alias("_count"),
        )
    )
    return cold_df.unionByName(hot_df)


def group_lists(children: Children, name: str, count: str | None = None) -> DataFrame:
    """Return each non-null key, an optional ``count`` column and the sorted list of its children.

    Duplicates and nulls are preserved. The children of a hot key are counted, sorted and rendered in parallel
    slices; the final task only concatenates those slices.
    """
    count_cols = [F.col("_count").alias(count)] if count else []
    lists_df = _collect_child_lists(children, children.find_groups())
    return lists_df.select(
        *key_columns(children.key), *count_cols, children.finished("_items").alias(name)
    )


def nest_join(
    parents: DataFrame,
    key: Key,
    children_by_col: Mapping[str, Children],
    *,
    keep_absent: bool = False,
    unique_parents: bool = False,
) -> DataFrame:
    """Add one list column to ``parents`` for each entry of ``children_by_col``.

    Duplicate parents each get the full list, duplicate children are preserved, and children with a null or
    unmatched key are dropped. A childless parent gets an empty list, or null with ``keep_absent``. A list
    replaces a parent column of the same name and keeps its position. Set ``unique_parents`` if parent keys
    are unique, to skip sampling the parents.
    """
    keys = key_columns(key)
    for children in children_by_col.values():
        validate_join_key_types(parents, keys, children.rows, children.key)
    output_cols = list(dict.fromkeys([*parents.columns, *children_by_col]))
    parents = parents.drop(*children_by_col)

    def find_parent_groups() -> OrderedGroups:
        return (
            OrderedGroups(keys, order=())
            if unique_parents
            else OrderedGroups.of(parents, keys)
        )

    parent_groups, *child_groups = run_concurrently(
        parents.sparkSession,
        [
            find_parent_groups,
            *[children.find_groups for children in children_by_col.values()],
        ],
    )
    nested_df = parents.select(keys).distinct() if parent_groups.has_hot else parents
    for (name, children), groups in zip(children_by_col.items(), child_groups):
        lists_df = _collect_child_lists(
            children, groups, parents.select(keys).toDF(*groups.keys)
        ).drop("_count")
        # Force a sort-merge join: the lists can be far larger than Spark estimates, so broadcasting is unsafe.
        nested_df = nested_df.join(
            lists_df.toDF(*keys, name).hint("merge"), keys, "left"
        )
    if parent_groups.has_hot:
        nested_df = parent_groups.salted_join(parents, nested_df)
    list_cols = {
        name: children.finished(name, keep_absent)
        for name, children in children_by_col.items()
    }
    return nested_df.withColumns(list_cols).select(output_cols)


def nest_in_parts(
    parents: DataFrame,
    key: Key,
    name: str,
    children: Children,
    part_children: Children | None = None,
    unique_parents: bool = False,
) -> tuple[DataFrame, DataFrame | None]:
    """Nest children for file output without collecting a hot key's full list into one row.

    Returns the cold parent rows with their lists in ``name``, and the hot parent rows or ``None``. Each hot
    parent row gets its own partition, where it is repeated for each part of its list, in order. ``is_first``
    and ``is_last`` flag the first and last part. ``part_children`` optionally overrides the format of the parts.
    """
    keys = key_columns(key)
    validate_join_key_types(parents, keys, children.rows, children.key)
    parent_groups = (
        OrderedGroups(keys, order=())
        if unique_parents
        else OrderedGroups.of(parents, keys)
    )
    groups = children.find_groups()
    children = children.settled(groups)
    renamed_groups = groups.renamed(keys)
    lists_df = _collect_cold_lists(children, groups).drop("_count").toDF(*keys, name)
    cold_df = parent_groups.salted_join(renamed_groups.cold_rows(parents), lists_df)
    cold_df = cold_df.select(*parents.columns, children.finished(name).alias(name))
    if not groups.has_hot:
        return cold_df, None
    partition_id = F.row_number().over(Window.orderBy(*keys)) - 1
    hot_parents_df = materialize(
        renamed_groups.hot_rows(parents).withColumn("_owner", partition_id), "owners"
    )
    if not (hot_parent_count := hot_parents_df.count()):
        return cold_df, None
    part_children = replace(part_children or children, rows=children.rows)
    slices_df = _collect_hot_slices(
        part_children, groups, hot_parents_df.select(keys).toDF(*groups.keys)
    ).drop("_count")
    parts_df = (
        slices_df.toDF(*keys, SLICE_COL, name)
        .join(hot_parents_df, keys)
        .repartitionById(hot_parent_count, "_owner")
    )
    window = Window.partitionBy("_owner").orderBy(SLICE_COL)
    flag_cols = {
        "is_first": F.isnull(F.lag(SLICE_COL).over(window)),
        "is_last": F.isnull(F.lead(SLICE_COL).over(window)),
    }
    return cold_df, parts_df.withColumns(flag_cols).sortWithinPartitions(
        "_owner", SLICE_COL
    ).select(*cold_df.columns, *flag_cols)


def unnest(parents: DataFrame, name: str, item: str, position: str) -> DataFrame:
    """Explode the list column ``name`` into one row per ``item``, with a 1-based ``position``.

    A childless parent keeps one row, with a null item at position 0.
    """
    exploded_df = parents.select(
        "*", F.posexplode_outer(name).alias(position, item)
    ).drop(name)
    return exploded_df.withColumn(position, zero_if_null(F.col(position) + 1))
