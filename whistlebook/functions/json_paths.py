"""Path statistics for JSON documents of arbitrary depth, which Spark's built-in functions cannot compute."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

from whistlebook.functions.json_values import parse_json

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_STATS_SCHEMA = "json_path string, json_type string, n_values long, n_payloads long, first_seen long, last_seen long"

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def aggregate_path_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each `mapInArrow` batch of `document` and `seen_at` to a `PATH_STATS_SCHEMA` row per path and type."""
    for batch in batches:
        n_values, timestamps_by_path = Counter(), defaultdict(list)
        for document, seen_at in zip(batch["document"], batch["seen_at"].to_pylist()):
            for typed_path, count in _count_values(document.as_py()).items():
                n_values[typed_path] += count
                timestamps_by_path[typed_path].append(seen_at)
        stats = [
            {
                "json_path": path.encode(errors="replace").decode(),
                "json_type": _TYPE_NAMES[value_type],
                "n_values": n_values[path, value_type],
                "n_payloads": len(timestamps),
                "first_seen": min(timestamps),
                "last_seen": max(timestamps),
            }
            for (path, value_type), timestamps in timestamps_by_path.items()
        ]
        if stats:
            yield pa.RecordBatch.from_pylist(stats)


def _count_values(document: str) -> dict[tuple[str, type], int]:
    """Count a document's values by path and type. Return an empty dict for invalid JSON."""
    try:
        stack = [("$", [parse_json(document)])]
    except ValueError:
        return {}
    counts = defaultdict(int)
    while stack:
        path, values = stack.pop()
        value_types = list(map(type, values))
        for value_type in set(value_types):
            counts[path, value_type] += value_types.count(value_type)
            if value_type is list:
                stack.append(
                    (
                        f"{path}[]",
                        [
                            item
                            for value in values
                            if type(value) is list
                            for item in value
                        ],
                    )
                )
            elif value_type is dict:
                stack += [
                    (f"{path}.{key}", children)
                    for key, children in _group_values_by_key(values).items()
                ]
    return counts


def _group_values_by_key(values: list) -> dict[str, list]:
    """Group the member values of all JSON objects in `values` by key."""
    values_by_key = defaultdict(list)
    for value in values:
        if type(value) is dict:
            for key, child in value.items():
                values_by_key[key].append(child)
    return values_by_key
