"""Parse and compare whole JSON documents in Python, for cases where Spark's built-in functions are not exact."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from decimal import Decimal, InvalidOperation
from json.scanner import py_make_scanner

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def json_equals(left: Column, right: Column) -> Column:
    """Check whether two strings are identical or contain equal JSON values; null if either is null.

    Whitespace, escaping and key order are ignored, and duplicate keys use the last value. Numbers are compared
    exactly, whereas Spark's VARIANT type would round them. Identical strings never leave the JVM.
    """

    @F.arrow_udf("boolean")
    def compare_documents(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else _json_values_equal(*pair) for pair in pairs],
            pa.bool_(),
        )

    return (left == right) | compare_documents(
        F.when(left != right, left), F.when(left != right, right)
    )


def parse_json(document: str, parse_number: Callable[[str], object] = float) -> object:
    """Parse strict JSON of any depth, applying `parse_number` to each numeric literal. Raise ValueError if invalid.

    The C scanner is limited by the native stack, so deeper documents use the Python one with a higher recursion limit.
    """
    decoder = json.JSONDecoder(
        parse_int=parse_number,
        parse_float=parse_number,
        parse_constant=_reject_constant,
    )
    try:
        return decoder.decode(document)
    except RecursionError:
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(
        original_limit + 3 * (document.count("[") + document.count("{"))
    )
    try:
        return decoder.decode(document)
    finally:
        sys.setrecursionlimit(original_limit)


def _json_values_equal(left_json: str, right_json: str) -> bool:
    try:
        stack = [
            (
                parse_json(left_json, _parse_exact_number),
                parse_json(right_json, _parse_exact_number),
            )
        ]
    except ValueError:
        return False
    while stack:
        left, right = stack.pop()
        if (
            isinstance(left, dict)
            and isinstance(right, dict)
            and left.keys() == right.keys()
        ):
            stack += [(value, right[key]) for key, value in left.items()]
        elif (
            isinstance(left, list)
            and isinstance(right, list)
            and len(left) == len(right)
        ):
            stack += zip(left, right)
        elif isinstance(left, dict | list) or left != right:
            return False
    return True


def _parse_exact_number(text: str) -> tuple[Decimal | str]:
    """Parse a Decimal, wrapped in a tuple so 1 does not equal true. Keep the string if its exponent is > 18 digits."""
    try:
        return (Decimal(text),)
    except InvalidOperation:
        return (text,)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
