"""Typed, lenient extraction of known paths from a JSON document.

Fields are declared by path and type. The `from_json` schema is derived from the fields a job requests, so each
document is parsed once and unused content is skipped. Every leaf is parsed as a string and cast afterwards, because
`from_json` rejects quoted numbers. A missing or malformed value becomes null without affecting other fields.

Expressions are built as SQL strings rather than Columns because they also define the staging views in the catalog.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from whistlebook.functions.json_rewrites import (
    json_shape,
    truncate_long_keys,
    limit_depth,
)
from whistlebook.functions.json_text import SENTINEL, STRICT_JSON_OPTIONS
from whistlebook.functions.sql import bound, literal, run_sql

# Path segment that selects the elements of an array.
_ARRAY_ELEMENT = "[]"

# Spark cannot return a value as a JSON string if it is nested deeper than this.
_MAX_COPY_DEPTH = 990

_ISO_INSTANT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_MISSING_SECONDS = r"^(.{16})(?=[Z+-])"


class Field(ABC):
    """Base class for a field extracted from a JSON object."""

    @abstractmethod
    def leaves(self) -> list[str]:
        """Return the dotted leaf paths this field reads, relative to its parent object."""

    @abstractmethod
    def sql(self, parent: str) -> str:
        """Build SQL that extracts this field from the parsed object expression `parent`."""

    def sql_for_each(self, parents: str) -> str:
        """Build SQL that extracts this field from each parsed object in the array expression `parents`."""
        return f"transform({parents}, item -> {self.sql('item')})"


@dataclass(frozen=True)
class ScalarField(Field):
    """A string or integer field. Escape sequences are decoded, and numbers may be quoted."""

    path: str
    sql_type: str = "string"

    def leaves(self) -> list[str]:
        return [self.path]

    def sql(self, parent: str) -> str:
        return f"try_cast({parent}.{self.path} AS {self.sql_type})"

    def sql_for_each(self, parents: str) -> str:
        # Casting the whole array uses codegen, whereas a cast inside a lambda is interpreted and slow.
        return f"try_cast({parents}.{self.path} AS array<{self.sql_type}>)"


@dataclass(frozen=True)
class TimestampField(Field):
    """An ISO 8601 timestamp field. Requires `Z` or an offset, so it never depends on the session time zone."""

    path: str

    def leaves(self) -> list[str]:
        return [self.path]

    def sql(self, parent: str) -> str:
        text = f"{parent}.{self.path}"
        with_seconds = f"regexp_replace({text}, {literal(_MISSING_SECONDS)}, '$1:00')"
        return f"IF({text} RLIKE {literal(_ISO_INSTANT)}, try_cast({with_seconds} AS timestamp_ltz), NULL)"


@dataclass(frozen=True)
class StringArrayField(Field):
    """An array read as strings, with null elements dropped. Empty if there is no array at the path."""

    path: str

    def leaves(self) -> list[str]:
        return [f"{self.path}.{_ARRAY_ELEMENT}"]

    def sql(self, parent: str) -> str:
        return f"array_compact(coalesce({parent}.{self.path}, array()))"


@dataclass(frozen=True)
class StructArrayField(Field):
    """An array of structs with `fields` extracted from each element. Null if there is no array at the path.

    Every element keeps its index regardless of its content. `position` names an optional field for that 0-based index.
    """

    path: str
    fields: Mapping[str, Field]
    position: str | None = None

    def only(self, names: Iterable[str]) -> StructArrayField:
        """Return a copy that selects only the named fields."""
        return replace(self, fields={name: self.fields[name] for name in names})

    def leaves(self) -> list[str]:
        return _leaf_paths(f"{self.path}.{_ARRAY_ELEMENT}", self.fields.values())

    def sql(self, parent: str) -> str:
        items = f"{parent}.{self.path}"
        columns = (
            {self.position: f"transform({items}, (item, place) -> place)"}
            if self.position
            else {}
        )
        columns |= {
            name: field.sql_for_each(items) for name, field in self.fields.items()
        }
        # `arrays_zip` takes its output field name from an argument that is itself a struct field.
        return f"arrays_zip({', '.join(f'struct({values} AS {name}).{name}' for name, values in columns.items())})"


@dataclass(frozen=True)
class DerivedField(Field):
    """A field computed from other fields. `formula` receives the SQL expression of each input."""

    formula: Callable[..., str]
    inputs: Sequence[Field]

    def leaves(self) -> list[str]:
        return [leaf for field in self.inputs for leaf in field.leaves()]

    def sql(self, parent: str) -> str:
        return self.formula(*(field.sql(parent) for field in self.inputs))


class PresenceField(Field):
    """A boolean field that indicates whether the parent object exists."""

    def leaves(self) -> list[str]:
        return []

    def sql(self, parent: str) -> str:
        return f"{parent} IS NOT NULL"


def read_fields(
    df: DataFrame, json_col: str, root: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Replace `json_col` with `fields`, extracted relative to the path `root`. Does not shuffle."""
    return run_sql(
        build_fields_query("documents", json_col, root, fields), documents=df
    )


def build_fields_query(
    relation: str, json_col: str, root: str, fields: Mapping[str, Field]
) -> str:
    """Build the SQL equivalent of `read_fields` for the named relation.

    The fields pass through a single-row generator so that predicate pushdown cannot make Spark reparse the document.
    """
    parsed = _parse_document_sql(json_col, _leaf_paths(root, fields.values()))
    select_list = ", ".join(
        f"{field.sql('_root')} AS {name}" for name, field in fields.items()
    )
    return f"""
        WITH parsed AS (SELECT * EXCEPT ({json_col}), {parsed}.{root} AS _root FROM {relation}),
             typed AS (SELECT * EXCEPT (_root), array(struct({select_list})) AS _fields FROM parsed)
        SELECT * EXCEPT (_fields), inline_outer(_fields) FROM typed
    """


def sanitize_json_sql(json_expr: str) -> str:
    """Build SQL that makes any part of a document readable as a string; null unless it is a valid JSON object.

    Only overlong keys and the deepest nesting levels are truncated, and no declared path can reach either.
    """
    sentinels = from_json_sql(
        f"""concat('[', whole, ',{{"_seal":{SENTINEL}}}]')""",
        "array<struct<_seal: string>>",
    )
    validated = f"IF(slice({sentinels}._seal, 2, 2) = array('{SENTINEL}'), whole, NULL)"
    return limit_depth(
        bound(validated, whole=truncate_long_keys(json_expr)), _MAX_COPY_DEPTH
    )


def _parse_document_sql(json_expr: str, paths: Sequence[str]) -> str:
    """Build SQL that parses `json_expr` with the schema derived from `paths`; null unless it is a valid JSON object.

    The fast path is a single `from_json`, but it ignores trailing content (detected with `SENTINEL`) and drops an
    entire array if one element has the wrong type. Only documents it finds corrupt use the fallback, which parses each
    array element separately. Both paths use the same parser, so they read values identically.
    """
    envelope = from_json_sql(
        f"""concat('{{"body":[', {json_expr}, '],"seal":{SENTINEL}}}')""",
        f"body array<{schema_from_paths(paths)}>, seal string, damaged string",
    )
    is_valid = f"envelope.seal = '{SENTINEL}' AND size(envelope.body) = 1 AND envelope.damaged IS NULL"
    fast_path = f"get(filter(array({envelope}), envelope -> {is_valid}), 0).body[0]"

    schema = schema_from_paths(paths, elements_as_text=True)
    parsed = f"struct({from_json_sql('text', schema)} AS value, {from_json_sql(json_shape('text'), schema)} AS shape)"
    fallback = bound(
        _parse_elements_sql("", paths),
        outline=bound(parsed, text=sanitize_json_sql(json_expr)),
    )
    return f"coalesce({fast_path}, {fallback})"


def _parse_elements_sql(prefix: str, paths: Sequence[str]) -> str:
    """Build SQL that parses the raw array elements under `prefix` in `outline.value` into the schema of `paths`.

    An element is parsed only if `outline.shape` shows it is an object rather than a string containing one.
    """
    value = f"outline.value{prefix}"
    children = _group_paths_by_prefix(paths)
    if schema_from_paths(paths) == schema_from_paths(paths, elements_as_text=True):
        return value
    if _ARRAY_ELEMENT in children:
        element = f"IF(startswith(shape, '{{'), {from_json_sql('element', schema_from_paths(children[_ARRAY_ELEMENT]))}, NULL)"
        return (
            f"zip_with({value}, outline.shape{prefix}, (element, shape) -> {element})"
        )
    fields = (
        f"'{name}', {_parse_elements_sql(f'{prefix}.`{name}`', subpaths)}"
        for name, subpaths in children.items()
    )
    return f"IF({value} IS NULL, NULL, named_struct({', '.join(fields)}))"


def from_json_sql(json_expr: str, schema: str) -> str:
    """Build a `from_json` call that parses strict JSON of any size."""
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damaged"}
    map_args = ", ".join(literal(part) for option in options.items() for part in option)
    return f"from_json({json_expr}, '{schema}', map({map_args}))"


def _leaf_paths(parent: str, fields: Iterable[Field]) -> list[str]:
    return [f"{parent}.{leaf}" for field in fields for leaf in field.leaves()]


def _group_paths_by_prefix(paths: Iterable[str]) -> dict[str, list[str]]:
    """Group dotted paths by their first segment, keeping the remaining subpath of each."""
    children = defaultdict(list)
    for path in filter(None, paths):
        prefix, _, subpath = path.partition(".")
        children[prefix].append(subpath)
    return children


def schema_from_paths(paths: Iterable[str], elements_as_text: bool = False) -> str:
    """Return the minimal DDL schema with a string leaf at each of the dotted `paths`."""
    children = _group_paths_by_prefix(paths)
    if not children:
        return "string"
    if _ARRAY_ELEMENT in children:
        return (
            "array<string>"
            if elements_as_text
            else f"array<{schema_from_paths(children[_ARRAY_ELEMENT])}>"
        )
    fields = (
        f"`{name}`: {schema_from_paths(subpaths, elements_as_text)}"
        for name, subpaths in children.items()
    )
    return f"struct<{', '.join(fields)}>"
