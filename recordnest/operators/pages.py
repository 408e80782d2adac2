"""Paginated nest join for parents whose children do not fit in one row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.operators.groups import OrderedGroups
from recordnest.operators.keyed import Key, key_columns
from recordnest.operators.nest import COPIES_COL, Children, validate_join_key_types

# A hot key's pages are distributed across tasks in blocks of this size.
PAGES_PER_BLOCK = 256


def _part_number(offset: Column, part_size: int) -> Column:
    return F.call_function("div", offset, F.lit(part_size)) + 1


def _split_runs(runs_df: DataFrame, part_col: str, part_size: int) -> DataFrame:
    """Split runs of duplicate children at multiples of ``part_size`` and number the parts in ``part_col``."""
    start = F.col("_offset")
    end = F.col("_offset") + F.col(COPIES_COL)
    parts_df = runs_df.withColumn(
        part_col,
        F.explode(
            F.sequence(_part_number(start, part_size), _part_number(end - 1, part_size))
        ),
    )
    part_start = F.greatest(start, (F.col(part_col) - 1) * part_size)
    return parts_df.withColumns(
        {
            "_offset": part_start,
            COPIES_COL: F.least(end, F.col(part_col) * part_size) - part_start,
        }
    )


def _paginate_cold_keys(
    children: Children, groups: OrderedGroups, output_col: str, page_size: int
) -> DataFrame:
    """Paginate the cold keys. The window, aggregation and join on the key share one shuffle of the children."""
    window = Window.partitionBy(*groups.keys).orderBy(*children.fields)
    child_count = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        groups.cold_rows(children.rows)
        .withColumn("page", _part_number(F.row_number().over(window) - 1, page_size))
        .withColumn("page_count", _part_number(child_count - 1, page_size))
        .groupBy(*groups.keys, "page", "page_count")
        .agg(children.sorted_list().alias(output_col))
    )


def _paginate_hot_keys(
    parents_df: DataFrame,
    keys: list[str],
    children: Children,
    groups: OrderedGroups,
    output_col: str,
    page_size: int,
) -> DataFrame:
    """Paginate the hot keys using runs of duplicate children and their offsets in the parent's list.

    Parent rows are replicated to each block of their pages to avoid shuffling the pages again.
    """
    hot_df = groups.hot_rows(children.rows, parents_df.select(keys).toDF(*groups.keys))
    runs_df = materialize(children.count_copies(hot_df), "runs")
    offsets_df = groups.with_offset(runs_df, "_offset", F.col(COPIES_COL))
    blocks_df = _split_runs(
        offsets_df, "_block", page_size * PAGES_PER_BLOCK
    ).repartition(*groups.keys, "_block")
    pages = _split_runs(blocks_df, "page", page_size).groupBy(
        *groups.keys, "_block", "page"
    )
    pages = pages.agg(children.sorted_list_of_copies()).toDF(
        *keys, "_block", "page", output_col
    )
    page_counts_df = (
        runs_df.groupBy(*groups.keys)
        .agg(_part_number(F.sum(COPIES_COL) - 1, page_size))
        .toDF(*keys, "page_count")
    )
    block = F.explode(
        F.sequence(F.lit(1), _part_number(F.col("page_count") - 1, PAGES_PER_BLOCK))
    )
    parent_blocks_df = (
        groups.renamed(keys)
        .join_hot(parents_df, page_counts_df, "inner")
        .withColumn("_block", block)
    )
    return parent_blocks_df.join(pages.hint("merge"), [*keys, "_block"]).drop("_block")


def paged_nest_join(
    parents_df: DataFrame,
    key: Key,
    output_col: str,
    children: Children,
    page_size: int,
    whole_rows: bool = False,
) -> DataFrame:
    """Split the sorted child list of each distinct parent key into pages of ``page_size`` children.

    Returns the key, ``page`` (1-based), ``page_count`` and the page's list in ``output_col``. With ``whole_rows``,
    every parent row gets its pages and keeps all its columns. A childless parent has one empty page. No row, group
    or task ever holds all the children of a hot key.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    keys = key_columns(key)
    validate_join_key_types(parents_df, keys, children.rows, children.key)
    groups = children.find_groups()
    children = children.settled(groups)
    parents_df = parents_df if whole_rows else parents_df.select(keys).distinct()
    parent_groups = (
        OrderedGroups.of(parents_df, keys)
        if whole_rows
        else OrderedGroups(keys, order=())
    )
    cold_df = _paginate_cold_keys(children, groups, output_col, page_size).toDF(
        *keys, "page", "page_count", output_col
    )
    pages_df = parent_groups.salted_join(
        groups.renamed(keys).cold_rows(parents_df), cold_df
    ).fillna(1, ["page", "page_count"])
    if groups.has_hot:
        pages_df = pages_df.unionByName(
            _paginate_hot_keys(
                parents_df, keys, children, groups, output_col, page_size
            )
        )
    page_cols = [F.col("page").cast("int"), F.col("page_count").cast("int")]
    return pages_df.select(
        *parents_df.columns, *page_cols, children.finished(output_col).alias(output_col)
    )
