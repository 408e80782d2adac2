"""Turn flat feeds into nested records, XML exports and reports with PySpark."""

from recordnest.operators.fold import fold_join
from recordnest.operators.nest import Children, group_lists, nest_join
from recordnest.operators.pages import paged_nest_join
from recordnest.sources.delimited import BadLineError, Feed

__all__ = [
    "BadLineError",
    "Children",
    "Feed",
    "fold_join",
    "group_lists",
    "nest_join",
    "paged_nest_join",
]
