"""Detect malformed values that permissive JSON parsing drops, and report their JSON paths.

Validation uses the same field definitions as parsing, so a value is reported if and only if the parser drops it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whistlebook.functions.json_fields import (
    DerivedField,
    Field,
    TimestampField,
    PresenceField,
    StructArrayField,
    ScalarField,
    sanitize_json_sql,
    from_json_sql,
    read_fields,
    schema_from_paths,
)
from whistlebook.functions.json_rewrites import json_shape
from whistlebook.functions.json_text import json_type
from whistlebook.functions.nested import pushdown_barrier
from whistlebook.functions.sql import bound, literal

NO_DOCUMENT = "no_document"
NOT_ARRAY = "not_array"
NOT_OBJECT = "not_object"
UNREADABLE = "unreadable"


@dataclass(frozen=True)
class _ParseableCheck(Field):
    """Check that a numeric or timestamp field is missing, null or parseable."""

    field: ScalarField | TimestampField

    def leaves(self) -> list[str]:
        return self.field.leaves()

    def sql(self, parent: str) -> str:
        return f"({parent}.{self.field.path} IS NULL OR {self.field.sql(parent)} IS NOT NULL)"


def find_faults(
    df: DataFrame, json_col: str, root: str, fields: Iterable[Field]
) -> DataFrame:
    """Return one row per fault in `json_col`, with `json_path`, `fault`, `json_type` and `faulty_value` columns.

    A fault is a missing object at `root`, a non-array value in an array field, a non-object array element, or an
    unparseable number or timestamp. A first pass filters out valid documents so that only the rest are inspected in
    detail. No shuffle is required.
    """
    flat_fields = list(_flatten_fields(fields))
    scalar_checks = _build_type_checks(flat_fields)
    array_checks = {
        field.path: _build_type_checks(field.fields.values())
        for field in flat_fields
        if isinstance(field, StructArrayField)
    }
    flagged_df = read_fields(
        df.withColumn("_text", F.col(json_col)),
        "_text",
        root,
        {"_sound": _fault_free_field(scalar_checks, array_checks)},
    )

    schema = schema_from_paths(
        f"{root}.{path}" for path in [*_paths(scalar_checks), *array_checks]
    )
    value_and_shape_sql = f"{from_json_sql('_text', schema)}.{root} AS value, {from_json_sql(json_shape('_text'), schema)}.{root} AS shape"
    candidates_df = flagged_df.filter("NOT _sound").withColumn(
        "_text", pushdown_barrier(F.expr(sanitize_json_sql(json_col)))
    )
    candidates_df = candidates_df.withColumn(
        "_root", pushdown_barrier(F.expr(f"struct({value_and_shape_sql})"))
    )

    no_document_fault = _fault_struct_sql("''", NO_DOCUMENT, json_col, "string(NULL)")
    field_faults = [
        _value_faults_sql("''", "_root", scalar_checks),
        *(_array_faults_sql(path, checks) for path, checks in array_checks.items()),
    ]
    faults = F.expr(
        f"IF(_root.value IS NULL, array({no_document_fault}), array_compact(concat({', '.join(field_faults)})))"
    )
    faults_df = candidates_df.select(
        "*", F.explode_outer(faults).alias("_fault")
    ).dropna(subset="_fault")

    value = F.col("_fault.value")
    shape = F.col("_fault.shape")
    value_type = F.when(shape != "", json_type(F.btrim(shape, F.lit('"')))).when(
        value.isNull(), "null"
    )
    return faults_df.select(
        *(name for name in df.columns if name != json_col),
        "_fault.json_path",
        "_fault.fault",
        value_type.when(shape.isNotNull(), "string").alias("json_type"),
        F.coalesce(value, F.lit("null")).alias("faulty_value"),
    )


def _flatten_fields(fields: Iterable[Field]) -> Iterator[Field]:
    for field in fields:
        yield from (
            _flatten_fields(field.inputs)
            if isinstance(field, DerivedField)
            else [field]
        )


def _build_type_checks(fields: Iterable[Field]) -> list[_ParseableCheck]:
    def needs_type_check(field: Field) -> bool:
        return (
            isinstance(field, TimestampField)
            or isinstance(field, ScalarField)
            and field.sql_type != "string"
        )

    return [
        _ParseableCheck(field)
        for field in dict.fromkeys(filter(needs_type_check, _flatten_fields(fields)))
    ]


def _paths(checks: Sequence[_ParseableCheck]) -> list[str]:
    return [check.field.path for check in checks]


def _fault_free_field(
    scalar_checks: Sequence[_ParseableCheck],
    array_checks: dict[str, Sequence[_ParseableCheck]],
) -> Field:
    """Build a field that is true only for valid documents. A missing array fails this check but yields no fault later."""

    def present_and_valid(checks: Iterable[Field]) -> Field:
        return DerivedField(
            lambda *conditions: f"({' AND '.join(conditions)})",
            [PresenceField(), *checks],
        )

    def all_elements_valid(path: str) -> Field:
        elements = StructArrayField(
            path, {"sound": present_and_valid(array_checks[path])}
        )
        return DerivedField(
            lambda records: f"array_contains({records}.sound, false) <=> false",
            [elements],
        )

    return present_and_valid([*scalar_checks, *map(all_elements_valid, array_checks)])


def _fault_struct_sql(path: str, fault: str, value: str, shape: str) -> str:
    return f"named_struct('json_path', {path}, 'fault', '{fault}', 'value', {value}, 'shape', {shape})"


def _value_faults_sql(
    prefix: str, parsed: str, checks: Sequence[_ParseableCheck]
) -> str:
    """Build a SQL array with one fault or null per check. `parsed` holds the `value` and `shape` of the object at `prefix`."""

    def fault_or_null_sql(check: _ParseableCheck) -> str:
        path = check.field.path
        fault = _fault_struct_sql(
            f"{prefix} || '{path}'",
            UNREADABLE,
            f"{parsed}.value.{path}",
            f"{parsed}.shape.{path}",
        )
        return f"IF({check.sql(f'{parsed}.value')}, NULL, {fault})"

    return f"array({', '.join(map(fault_or_null_sql, checks))})"


def _array_faults_sql(path: str, checks: Sequence[_ParseableCheck]) -> str:
    value = f"_root.value.{path}"
    shape = f"_root.shape.{path}"
    element_path = f"concat('{path}[', place, ']')"
    schema = schema_from_paths(_paths(checks))
    parsed = f"struct({from_json_sql('element.value', schema)} AS value, {from_json_sql('element.shape', schema)} AS shape)"
    field_faults = (
        bound(
            _value_faults_sql(f"{element_path} || '.'", "parsed", checks), parsed=parsed
        )
        if checks
        else "array()"
    )
    not_object_fault = _fault_struct_sql(
        element_path, NOT_OBJECT, "element.value", "element.shape"
    )
    element_faults = f"IF(startswith(element.shape, '{{'), {field_faults}, array({not_object_fault}))"

    string_arrays = ", ".join(
        from_json_sql(array, "array<string>") for array in (value, shape)
    )
    elements = f"zip_with({string_arrays}, (value, shape) -> named_struct('value', value, 'shape', shape))"
    return f"""
        CASE WHEN {shape} IS NULL THEN array()
             WHEN startswith({shape}, '[') THEN flatten(transform({elements}, (element, place) -> {element_faults}))
             ELSE array({_fault_struct_sql(literal(path), NOT_ARRAY, value, shape)}) END
    """
