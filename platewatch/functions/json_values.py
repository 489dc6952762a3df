"""Strict parsing of loosely typed JSON objects, preserving number formatting.

Spark's JSON functions reformat numbers (the phone ``1007958558.0`` becomes ``1.007958558E9``),
accept text after the closing brace, and coerce ``true`` to the string ``"true"``. All three affect
correctness here, so payloads are decoded with Python's ``json`` module in an Arrow UDF.
"""

import json
from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# A top-level key, or a tuple of keys and list indexes locating a nested value.
Path = str | tuple[str | int, ...]

# Extended JSON encoding of NaN, which the document store uses for a missing number.
_WRAPPED_NAN = {"$numberDouble": "NaN"}
_TYPE_NAMES = {"NoneType": "null", "bool": "boolean", "str": "string", "list": "array"}


def _extract_from_object(
    body: Column | str, extractor: Callable[[dict], list]
) -> Column:
    """Decode ``body`` and apply ``extractor``, returning an ``array<string>``.

    Returns null unless ``body`` is a single JSON object. Numbers are passed to ``extractor`` as
    their raw source bytes.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_batch(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=str.encode, parse_float=str.encode, parse_constant=reject_constant
        )

        def parse_record(text: str | None) -> list | None:
            try:
                document = decoder.decode(text or "")
            except (ValueError, RecursionError):
                return None
            if not isinstance(document, dict):
                return None
            # An escaped lone surrogate is valid JSON but cannot be encoded as UTF-8.
            return [
                value.encode(errors="replace") if isinstance(value, str) else value
                for value in extractor(document)
            ]

        return pa.array(
            [parse_record(text) for text in bodies.to_pylist()], pa.list_(pa.string())
        )

    # Marked nondeterministic only to stop a filter on the result from evaluating the UDF twice.
    return arrow_udf(parse_batch, "array<string>").asNondeterministic()(
        make_valid_utf8(body)
    )


def extract_json_values(
    body: Column | str, paths: Sequence[Path], strings_only: Collection[Path] = ()
) -> Column:
    """Extract the strings and numbers at ``paths``, in order, preserving number formatting.

    Other types yield null, as do numbers at paths listed in ``strings_only``. Keys are
    case-sensitive, and duplicate keys resolve to the last occurrence.
    """
    path_types = [
        (path, str if path in strings_only else (str, bytes)) for path in paths
    ]

    def get_nested_value(value, path: tuple):
        for segment in path:
            if isinstance(value, dict):
                value = value.get(segment)
            elif (
                isinstance(value, list)
                and isinstance(segment, int)
                and segment < len(value)
            ):
                value = value[segment]
            else:
                return None
        return value

    def extract_values(document: dict) -> list:
        values = []
        for path, allowed_types in path_types:
            value = (
                get_nested_value(document, path)
                if isinstance(path, tuple)
                else document.get(path)
            )
            values.append(value if isinstance(value, allowed_types) else None)
        return values

    return _extract_from_object(body, extract_values)


def json_field_types(body: Column | str) -> Column:
    """Return a ``type:key`` string for each top-level key of the JSON object.

    Uses JSON type names, except that numbers are reported as ``integer`` or ``double`` and the
    Extended JSON NaN wrapper as ``nan``.
    """

    def infer_type(value) -> str:
        if isinstance(value, bytes):
            return "integer" if value.lstrip(b"-").isdigit() else "double"
        if isinstance(value, dict):
            return "nan" if value == _WRAPPED_NAN else "object"
        return _TYPE_NAMES[type(value).__name__]

    return _extract_from_object(
        body,
        lambda document: [
            f"{infer_type(value)}:{key}" for key, value in document.items()
        ],
    )
