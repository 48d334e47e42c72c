"""Declared schemas of the warehouse tables.

Column names are the library's own; every column is nullable because exports are not
trusted. Timestamps are instants on a UTC axis.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampType()
_STR = T.StringType()
_LONG = T.LongType()
_INT = T.IntegerType()
_DOUBLE = T.DoubleType()
_FLOAT = T.FloatType()
_LABELS = T.ArrayType(_STR)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    # Signal definitions, re-stamped over time; facts refer to them by id alone.
    "numeric_defs": _struct(("ts", _TS), ("numeric_id", _LONG), ("label", _STR), ("sub_label", _STR)),
    "enum_defs": _struct(("ts", _TS), ("enum_id", _LONG), ("label", _STR)),
    "wave_defs": _struct(("ts", _TS), ("wave_id", _LONG), ("label", _STR), ("period_ms", _INT),
                         ("abs_upper", _DOUBLE), ("abs_lower", _DOUBLE),
                         ("scaled_upper", _INT), ("scaled_lower", _INT)),
    "alert_codes": _struct(("source", _LONG), ("code", _LONG), ("source_label", _STR),
                           ("mdc_alert", _STR), ("alert_kind", _STR), ("severity", _STR)),
    # Facts, which grow with the archive.
    "numeric_values": _struct(("ts", _TS), ("numeric_id", _LONG), ("patient_id", _STR), ("value", _FLOAT)),
    "enum_values": _struct(("ts", _TS), ("enum_id", _LONG), ("patient_id", _STR), ("value", _STR)),
    "wave_chunks": _struct(("ts", _TS), ("wave_id", _LONG), ("patient_id", _STR), ("samples", T.BinaryType())),
    "alert_rows": _struct(("ts", _TS), ("alert_id", _STR), ("patient_id", _STR), ("source", _LONG),
                          ("code", _LONG), ("label", _STR)),
    "patient_log": _struct(("ts", _TS), ("patient_id", _STR), ("bed_label", _STR), ("admit_state", _INT),
                           ("clinical_unit", _STR), ("gender", _INT)),
    # Stay catalogue.
    "stays": _struct(("patient_id", _STR), ("last_name", _STR), ("first_name", _STR), ("lifetime_id", _STR),
                     ("bed_label", _STR), ("clinical_unit", _STR), ("data_begin", _TS), ("data_end", _TS)),
    "stay_labels": _struct(("patient_id", _STR), ("numeric_labels", _LABELS),
                           ("numeric_sub_labels", _LABELS), ("wave_labels", _LABELS)),
}

#: Columns of a catalogue search result: the stay, then the labels recorded during it.
STAY_COLUMNS = [f.name for f in TABLE_SCHEMAS["stays"].fields]
LABEL_ARRAY_COLUMNS = ["numeric_labels", "numeric_sub_labels", "wave_labels"]


class SchemaMismatch(ValueError):
    """Input whose columns or types differ from the declared schema."""


def check_schema(name: str, actual: T.StructType, strict: bool) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` carries the declared columns.

    ``strict`` demands exactly the declared columns and types (loads that write curated
    tables); otherwise extra columns are allowed and a timestamp without zone is accepted
    for a timestamp, since it is cast to the UTC axis on read.
    """
    declared = TABLE_SCHEMAS[name]
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        got = have.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            ok_relaxed = (not strict and isinstance(field.dataType, T.TimestampType)
                          and isinstance(got, T.TimestampNTZType))
            if not ok_relaxed:
                problems.append(f"{field.name} is {got.simpleString()}, "
                                f"expected {field.dataType.simpleString()}")
    if strict:
        extra = sorted(set(have) - {f.name for f in declared.fields})
        problems.extend(f"unexpected column {c}" for c in extra)
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
