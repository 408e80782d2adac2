"""Column helpers for nulls, arrays, structs, size estimates and timestamps."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

MICROSECONDS_PER_DAY = 86_400_000_000


def all_present(columns: Iterable[Column | str]) -> Column:
    """Check whether all columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def zero_if_null(number: Column | str) -> Column:
    """Replace a null number with zero."""
    return F.coalesce(number, F.lit(0))


def empty_if_null(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def default_if_null(record: Column | str, default: Mapping[str, object]) -> Column:
    """Replace a null struct with ``default``. Null fields of a non-null struct stay null."""
    return F.coalesce(
        record, F.struct(*[F.lit(value).alias(name) for name, value in default.items()])
    )


def drop_nested_field(records: Column | str, field_name: str) -> Column:
    """Drop a field from every struct in an array."""
    return F.transform(records, lambda record: record.dropFields(field_name))


def estimate_min_bytes(value: Column, data_type: DataType) -> Column:
    """Return a lower bound on a value's size in bytes within a row, where each field takes an 8-byte slot."""
    zero = F.lit(0).cast("long")
    match data_type:
        case StringType():
            size = F.octet_length(value)
        case StructType():
            field_sizes = [
                8 + estimate_min_bytes(value[field.name], field.dataType)
                for field in data_type
            ]
            size = F.when(F.isnotnull(value), sum(field_sizes, F.lit(8)))
        case ArrayType(elementType=item_type):
            slot_bytes = (
                8 if isinstance(item_type, StringType | StructType | ArrayType) else 1
            )
            size = F.aggregate(
                value,
                zero,
                lambda acc, item: acc
                + slot_bytes
                + estimate_min_bytes(item, item_type),
            )
        case _:
            size = zero
    return F.coalesce(size, zero)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    day_micros = F.lit(MICROSECONDS_PER_DAY)
    return F.date_from_unix_date(
        F.call_function("div", micros - F.pmod(micros, day_micros), day_micros).cast(
            "int"
        )
    )
