"""Render arrays, tuples and nested structs as readable single-line strings. Values are never escaped."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

NULL_TEXT = "null"
LIST_SEPARATOR = ", "


@dataclass(frozen=True)
class RecordStyle:
    """The delimiters that enclose and separate the ``name=value`` pairs of a record."""

    opening: str
    separator: str
    closing: str


PARENTHESES = RecordStyle("(", ", ", ")")
BRACKETS = RecordStyle("[", ",", "]")


def render_list(items: Column | str) -> Column:
    """Render an array of strings as ``[a, b]``. A null array stays null."""
    return F.concat(
        F.lit("["), F.array_join(items, LIST_SEPARATOR, NULL_TEXT), F.lit("]")
    )


def render_delimited(
    values: Iterable[Column | str], separator: str, null: str = NULL_TEXT
) -> Column:
    """Render strings as ``a;b;c``, using ``null`` as the placeholder for null values."""
    null_placeholder = F.lit(null)
    return F.concat_ws(
        separator, *[F.coalesce(value, null_placeholder) for value in values]
    )


def render_fields(record: Column, schema: StructType, separator: str) -> Column:
    """Render the values of a flat struct as ``a;b;c``."""
    return render_delimited(
        [record[name].cast("string") for name in schema.names], separator
    )


def render_tuple(*values: Column) -> Column:
    """Render values as ``(a,b)``."""
    string_cols = [value.cast("string") for value in values]
    return F.concat(F.lit("("), render_delimited(string_cols, ","), F.lit(")"))


def render_optional(text: Column) -> Column:
    """Render a nullable string as ``Optional[x]`` or ``Optional.empty``."""
    return F.coalesce(
        F.concat(F.lit("Optional["), text, F.lit("]")), F.lit("Optional.empty")
    )


def render_csv_field(text: Column) -> Column:
    """Quote a field if a standard CSV reader would otherwise split, unquote or trim it."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[,"\r\n]|\A | \z'), quoted).otherwise(text)


def render_record(
    record: Column,
    schema: StructType,
    label: str,
    style: RecordStyle = PARENTHESES,
    nested_labels: Mapping[str, str] | None = None,
) -> Column:
    """Render a struct of any schema as ``Label(a=1, b=[x, y])``.

    ``nested_labels`` maps a field name to the label for structs nested in that field. The label defaults
    to the field name.
    """
    labels = nested_labels or {}

    def render(value: Column, data_type: DataType, type_label: str) -> Column:
        match data_type:
            case StructType():
                parts = [F.lit(type_label + style.opening)]
                for index, field in enumerate(data_type):
                    text = render(
                        value[field.name],
                        field.dataType,
                        labels.get(field.name, field.name),
                    )
                    parts.append(
                        F.lit(f"{style.separator if index else ''}{field.name}=")
                    )
                    parts.append(F.coalesce(text, F.lit(NULL_TEXT)))
                return F.when(
                    F.isnotnull(value), F.concat(*parts, F.lit(style.closing))
                )
            case ArrayType(elementType=StringType()):
                return render_list(value)
            case ArrayType(elementType=item_type):
                return render_list(
                    F.transform(value, lambda item: render(item, item_type, type_label))
                )
            case StringType():
                return value
        return value.cast("string")

    return render(record, schema, label)
