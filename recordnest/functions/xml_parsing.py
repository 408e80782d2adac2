"""Strict XML parsing in Arrow batches.

Spark's ``from_xml`` accepts any root element and trailing text, and keeps the last of repeated elements;
its XPath functions fail the task on a malformed document. Input files need a validation result instead, so they
are parsed with the standard library's expat parser. It only extracts strings; type conversion stays in Spark.
"""

import gc
import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MALFORMED = "malformed"
WRONG_ROOT = "wrong_root"
ATTRIBUTE_PREFIX = "_"
# Parsed XML uses many times the memory of its source text, so parse only about this many bytes at a time.
STEP_BYTES = 1 << 18
# Matches fields that can be resolved independently in each chunk of a root, unlike the root or a positional child.
FIELD_BY_NAME = re.compile(r"(\.//)?\w[\w.:-]*")


def _reject_doctype(*_: object) -> None:
    raise expat.ExpatError("The document has a DOCTYPE")


def _detach_completed_children(root: Element) -> Element:
    """Move all children except the last, which may still be open, to a copy of the root."""
    partial_root = Element(root.tag, root.attrib)
    partial_root.extend(root[:-1])
    del root[:-1]
    return partial_root


def _parse_root(
    text: memoryview,
    allow_doctype: bool = False,
    take_part: Callable[[Element], None] | None = None,
) -> Element | None:
    """Parse a document without namespace processing: prefixes stay in names and ``xmlns`` is a plain attribute.

    By default a DOCTYPE is rejected before it is read. Even when it is allowed, external entities are never fetched.

    While a large document is parsed, the ``take_part`` callback receives each chunk of completed children under a
    copy of the root. The returned root contains only the remaining children.
    """
    # Spark strings are UTF-8, regardless of the encoding the document declares.
    parser = expat.ParserCreate("utf-8")
    tree = TreeBuilder()
    parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (tree.start, tree.end, tree.data)
    if not allow_doctype:
        parser.StartDoctypeDeclHandler = _reject_doctype
    document = tree.start("", {})
    try:
        while take_part and len(text) > STEP_BYTES:
            parser.Parse(text[:STEP_BYTES], False)
            text = text[STEP_BYTES:]
            if len(document) and len(document[0]) > 1:
                take_part(_detach_completed_children(document[0]))
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return document[0]


def _own_text(element: Element) -> str:
    text = element.text or ""
    return (
        text + "".join(child.tail or "" for child in element) if len(element) else text
    )


def _make_element_reader(data_type: DataType) -> Callable[[Element], object]:
    if not isinstance(data_type, StructType):
        return _own_text
    readers = {
        field.name: _make_field_reader(field.name, field.dataType)
        for field in data_type
    }
    return lambda element: {
        name: read_field(element) for name, read_field in readers.items()
    }


def _make_field_reader(name: str, data_type: DataType) -> Callable[[Element], object]:
    if name.startswith(ATTRIBUTE_PREFIX):
        return lambda parent: parent.get(name.removeprefix(ATTRIBUTE_PREFIX))
    if isinstance(data_type, ArrayType):
        read_item = _make_element_reader(data_type.elementType)
        return lambda parent: [read_item(child) for child in parent.findall(name)]
    read_element = _make_element_reader(data_type)
    return lambda parent: (
        None if (child := parent.find(name)) is None else read_element(child)
    )


def _merge_parts(partial_results: pa.StructArray) -> dict:
    """Merge a root's partial results, concatenating arrays and taking the first non-null value of other fields."""
    return {
        field.name: (
            values.flatten()
            if pa.types.is_list(field.type)
            else next(iter(values.drop_null()), None)
        )
        for field, values in zip(partial_results.type, partial_results.flatten())
    }


def _split_batch(batch: pa.Array) -> Iterator[list[memoryview]]:
    """Split a batch into zero-copy chunks of about ``STEP_BYTES``. Nulls are treated as empty strings."""
    chunk, chunk_bytes = [], 0
    for text in batch:
        chunk.append(memoryview(text.as_buffer() if text.is_valid else b""))
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= STEP_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _map_texts(
    texts: Column | str, convert: Callable[[memoryview], object], return_type: DataType
) -> Column:
    arrow_type = to_arrow_type(return_type)

    def convert_chunk(chunk: list[memoryview]) -> pa.Array:
        # Element trees have no reference cycles, and scanning them for cycles would take longer than parsing.
        gc.disable()
        try:
            return pa.array([convert(text) for text in chunk], arrow_type)
        finally:
            gc.enable()

    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(convert_chunk, _split_batch(batch))

    # Mark the UDF nondeterministic so the optimizer does not run it once for a filter and again for a projection.
    parse_udf = F.arrow_udf(convert_batches, return_type).asNondeterministic()
    # Invalid UTF-8 becomes null, so it is treated as malformed instead of failing the task.
    return parse_udf(F.try_validate_utf8(texts))


def parse_xml(
    texts: Column | str, root: str, schema: StructType, allow_doctype: bool = False
) -> Column:
    """Parse each XML string into ``struct<problem, content>``, where exactly one field is null.

    ``schema`` describes the root element's content, and all its leaf fields must be strings. A field maps to the
    first direct child with that name, an array to all such children, and ``_name`` to an attribute; ``.//name``
    matches at any depth. Text is decoded but not trimmed. A missing element is null and an empty one is ``''``.
    """
    read_content = _make_element_reader(schema)
    content_type = to_arrow_type(schema)
    supports_chunking = all(FIELD_BY_NAME.fullmatch(name) for name in schema.names)

    def parse_document(text: memoryview) -> dict:
        partial_results = []

        def read_chunk(partial_root: Element) -> None:
            partial_results.append(pa.array([read_content(partial_root)], content_type))

        element = _parse_root(
            text, allow_doctype, read_chunk if supports_chunking else None
        )
        if element is None:
            return {"problem": MALFORMED}
        if element.tag != root:
            return {"problem": WRONG_ROOT}
        if not partial_results:
            return {"content": read_content(element)}
        read_chunk(element)
        return {"content": _merge_parts(pa.concat_arrays(partial_results))}

    result_schema = StructType(
        [StructField("problem", StringType()), StructField("content", schema)]
    )
    return _map_texts(texts, parse_document, result_schema)


def _count_paths(text: memoryview) -> list[tuple[str, int, int]]:
    totals, max_per_parent = Counter(), Counter()

    def count_chunk_paths(partial_root: Element) -> None:
        totals[f"/{partial_root.tag}"] = max_per_parent[f"/{partial_root.tag}"] = 1
        stack = [(f"/{partial_root.tag}", partial_root)]
        while stack:
            parent_path, parent = stack.pop()
            children = [(f"{parent_path}/{child.tag}", child) for child in parent]
            for path, count in Counter(path for path, _ in children).items():
                totals[path] += count
                max_per_parent[path] = (
                    totals[path]
                    if parent is partial_root
                    else max(max_per_parent[path], count)
                )
            stack.extend((path, child) for path, child in children if len(child))

    root = _parse_root(text, take_part=count_chunk_paths)
    if root is None:
        return []
    count_chunk_paths(root)
    return [(path, count, max_per_parent[path]) for path, count in totals.items()]


def element_paths(texts: Column | str) -> Column:
    """Return each document's element paths with their counts, or an empty array if it is malformed."""
    path_schema = (
        StructType()
        .add("path", StringType())
        .add("elements", LongType())
        .add("per_parent", IntegerType())
    )
    return _map_texts(texts, _count_paths, ArrayType(path_schema))
