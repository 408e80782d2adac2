"""Join custom aggregations of child rows to their parents without collecting the children into arrays."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordnest.operators.keyed import Key, key_columns, lookup_join
from recordnest.operators.nest import validate_join_key_types


def fold_join(
    parents: DataFrame,
    children: DataFrame,
    key: Key,
    aggregations: Mapping[str, Column],
    *,
    foreign_key: Key | None = None,
    sees: Sequence[Column | str] = (),
    finish: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each parent's children and add the results as columns on the parent row.

    ``aggregations`` maps output column names to aggregate expressions over the children. ``foreign_key`` defaults
    to ``key``. Parent columns listed in ``sees`` are available to the aggregates as fields of the ``parent`` struct.
    Children are partially aggregated before the shuffle, so a parent may have any number of them. Parents without
    children get each aggregate's result for empty input. ``finish`` then adds columns derived from any of the
    parent and aggregated columns.
    """
    keys = key_columns(key)
    foreign_keys = key_columns(foreign_key or key)
    validate_join_key_types(parents, keys, children, foreign_keys)
    join_keys = {f"_owner_{name}": F.col(name) for name in keys}
    children = children.withColumns(dict(zip(join_keys, map(F.col, foreign_keys))))
    if sees:
        parent_lookup = (
            parents.withColumns(join_keys)
            .select(*join_keys, F.struct(*sees).alias("_parent"))
            .distinct()
        )
        children = lookup_join(
            children, parent_lookup, list(join_keys), "inner"
        ).withColumn("parent", F.col("_parent"))
        join_keys["_parent"] = F.struct(*sees)
    agg_struct = F.struct(
        *[expr.alias(name) for name, expr in aggregations.items()]
    ).alias("_folded")
    empty_result = children.limit(0).agg(agg_struct).scalar()
    return (
        lookup_join(
            parents.withColumns(join_keys),
            children.groupBy(*join_keys).agg(agg_struct),
            list(join_keys),
        )
        .withColumn("_folded", F.coalesce("_folded", empty_result))
        .withColumns({name: F.col("_folded")[name] for name in aggregations})
        .withColumns(dict(finish or {}))
        .drop("_folded", *join_keys)
    )
