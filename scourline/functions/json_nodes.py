"""Flatten JSON documents of arbitrary depth into lists of nodes.

Spark's built-in functions expand one level at a time and cannot recurse. Chaining them requires an extra
pass to determine the depth, and is several times slower than this UDF.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_NODE_TYPE = pa.struct(
    [
        ("json_path", pa.string()),
        ("value_type", pa.string()),
        ("text_value", pa.string()),
        ("number_value", pa.float64()),
        ("is_repeat", pa.bool_()),
    ]
)
_VALUE_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "bool",
    type(None): "null",
}


def extract_json_nodes(
    text: Column,
    number_elements: bool = True,
    skip: Sequence[str] = (),
    defaults: Mapping[str, str] | None = None,
    leaves_only: bool = False,
) -> Column:
    """Return the nodes of a JSON document, or an empty array if it is not strict JSON or has duplicate keys.

    Paths start with ``$`` and append ``.key`` for object members and the index for array elements (``[]`` if
    ``number_elements`` is false). ``is_repeat`` is true if an earlier node has the same path and type.
    Subtrees at the dotted paths in ``skip`` are excluded, ``defaults`` fills in missing or null top-level
    members, and ``leaves_only`` omits object and array nodes.
    """
    # The depth distinguishes the nested member b of a from a single member named "a.b".
    skip_depths = {f"$.{path}": path.count(".") + 1 for path in skip}
    defaults = dict(defaults or {})

    # Nested functions are pickled by value, so executors do not need this package installed.
    @arrow_udf(from_arrow_type(pa.list_(_NODE_TYPE)))
    def list_nodes(texts: pa.Array) -> pa.Array:
        import json
        import sys
        from collections import deque

        def raise_invalid_json(_):
            raise ValueError("not strict JSON")

        def reject_duplicate_keys(pairs):
            members = dict(pairs)
            return members if len(members) == len(pairs) else raise_invalid_json(pairs)

        def walk(root):
            if type(root) is dict:
                root.update(
                    {
                        key: value
                        for key, value in defaults.items()
                        if root.get(key) is None
                    }
                )
            queue, seen = deque([(0, "$", root)]), set()
            while queue:
                depth, path, value = queue.popleft()
                if skip_depths.get(path) == depth:
                    continue
                value_type = type(value)
                if value_type is dict:
                    queue += [
                        (depth + 1, f"{path}.{key}", member)
                        for key, member in value.items()
                    ]
                elif value_type is list:
                    suffixes = (
                        f".{index}" if number_elements else "[]"
                        for index in range(len(value))
                    )
                    queue += [
                        (depth + 1, path + suffix, element)
                        for suffix, element in zip(suffixes, value)
                    ]
                if leaves_only and value_type in (dict, list):
                    continue
                text_value = (
                    value
                    if value_type is str
                    else str(value).lower() if value_type is bool else None
                )
                yield path, _VALUE_TYPES[value_type], text_value, (
                    value if value_type is float else None
                ), (path, value_type) in seen
                seen.add((path, value_type))

        def replace_lone_surrogates(node):
            # A JSON escape can produce a lone surrogate, which is invalid in UTF-8. Use '?', as Spark's parser does.
            return tuple(
                field.encode(errors="replace").decode() if type(field) is str else field
                for field in node
            )

        strict_options = {
            "object_pairs_hook": reject_duplicate_keys,
            "parse_int": float,
            "parse_constant": raise_invalid_json,
        }
        c_decoder = json.JSONDecoder(**strict_options)
        py_decoder = json.JSONDecoder(**strict_options)
        py_decoder.scan_once = json.scanner.py_make_scanner(py_decoder)

        def decode(document):
            try:
                return c_decoder.decode(document)
            except RecursionError:
                # The C scanner has a fixed stack size. The Python scanner uses two heap frames per nesting level.
                original_limit = sys.getrecursionlimit()
                sys.setrecursionlimit(original_limit + 2 * len(document))
                try:
                    return py_decoder.decode(document)
                finally:
                    sys.setrecursionlimit(original_limit)

        def flatten_document(document):
            try:
                nodes = walk(decode(document or ""))
            except ValueError:
                return []
            return list(
                map(replace_lone_surrogates, nodes)
                if "\\ud" in document or "\\uD" in document
                else nodes
            )

        # Nodes use far more memory as Python objects, so process the documents in small chunks.
        chunks = (
            texts[start : start + 256].to_pylist()
            for start in range(0, len(texts) + 1, 256)
        )
        return pa.concat_arrays(
            [
                pa.array(list(map(flatten_document, chunk)), pa.list_(_NODE_TYPE))
                for chunk in chunks
            ]
        )

    # Marked nondeterministic so that the optimizer does not copy the call into filters and parse documents twice.
    return list_nodes.asNondeterministic()(text)
