"""Level-wise (Apriori-style) mining of frequent itemsets up to a maximum size.

Spark's FP-growth has no itemset size limit, so a few baskets sharing dozens of items would make it enumerate
every subset of those items. Here, each basket extends only those of its itemsets already known to be frequent
(Agrawal and Srikant, 1994), so the result size bounds the cost of even a very large basket.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordnest.execution import materialize
from recordnest.operators.keyed import lookup_join


def _extend_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending each ``members`` itemset with each later item in its sorted basket."""
    next_position = F.explode(F.sequence(F.col("last") + 1, F.size("items")))
    return (
        basket_itemsets.filter(F.col("last") < F.size("items"))
        .withColumn("last", next_position)
        .withColumn(
            "members", F.array_append("members", F.element_at("items", F.col("last")))
        )
    )


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted ``members`` of each itemset of size 2 to ``max_size`` found in at least ``min_count`` baskets.

    ``df`` must have one row per basket and distinct item. ``count`` is the itemset's exact support count.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    frequent_items = df.groupBy(item_col).count().filter(F.col("count") >= min_count)
    # Basket size is bounded by the number of frequent items. Identical baskets collapse into one row with a count.
    baskets = (
        lookup_join(df, frequent_items, item_col, "left_semi")
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list(item_col)).alias("items"))
        .filter(F.size("items") >= 2)
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )
    empty_itemset_cols = {"members": F.slice("items", 1, 0), "last": F.lit(0)}
    basket_itemsets = _extend_itemsets(
        materialize(baskets, "baskets").withColumns(empty_itemset_cols)
    )
    frequent_by_level = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(basket_itemsets)
        support_counts = candidates.groupBy("members").agg(
            F.sum("copies").alias("count")
        )
        frequent_by_level.append(
            materialize(support_counts.filter(F.col("count") >= min_count), "itemsets")
        )
        basket_itemsets = candidates.join(frequent_by_level[-1], "members", "left_semi")
    return reduce(DataFrame.unionByName, frequent_by_level)
