"""Render each customer's orders and order lines as one text record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordnest.functions.rendering import PARENTHESES, RecordStyle, render_record
from recordnest.operators.nest import Children, nest_join
from recordnest.sources.tables import table_path


def render_order_statements(
    customers: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    labels: tuple[str, str, str] = ("Customer", "Order", "Line"),
    style: RecordStyle = PARENTHESES,
) -> DataFrame:
    """Nest lines under orders and orders under customers, and render each level from its schema."""
    customer_label, order_label, line_label = labels
    line_items = Children(
        lines,
        "l_orderkey",
        ["l_linenumber", "l_partkey", "l_returnflag"],
        short_lists=True,
    )
    orders_with_lines = nest_join(
        orders,
        "o_orderkey",
        {"lines": line_items.rendered(render_record, line_label, style).listed()},
        unique_parents=True,
    )
    customer_orders = Children(
        orders_with_lines,
        "o_custkey",
        ["o_orderkey", "o_orderstatus", "lines"],
        sample_from=orders,
        short_lists=True,
    )
    nested = nest_join(
        customers.select("c_custkey", "c_name"),
        "c_custkey",
        {
            "orders": customer_orders.rendered(
                render_record, order_label, style
            ).listed()
        },
        unique_parents=True,
    )
    statement = render_record(
        F.struct(*nested.columns), nested.schema, customer_label, style
    )
    return nested.select("c_custkey", statement.alias("line"))


def customer_order_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every customer with all their orders and order lines, nested two levels deep."""
    tables = [
        spark.read.parquet(table_path(data_dir, name))
        for name in ("customer", "orders", "lineitem")
    ]
    return render_order_statements(*tables)
