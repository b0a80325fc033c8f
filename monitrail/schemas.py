"""Declared schemas of the warehouse views, the job's state tables and the file listings.

Tables are always read with these schemas, never inferred: identifiers can have leading zeros and
an inferred CSV schema would silently turn them into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, I, L, D, B, BIN = (
    T.StringType(),
    T.TimestampType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.BinaryType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_STATE = _struct(
    ("patient_id", S), ("ts", TS), ("admit_state", I), ("clinical_unit", S), ("bed_label", S)
)
PATIENT_ATTRIBUTE = _struct(("patient_id", S), ("ts", TS), ("name", S), ("value", S))
PATIENT_LIST = _struct(("patient_id", S), ("lifetime_id", S))

NUMERIC_DEF_CORE = (
    ("id", L), ("ts", TS), ("base_physio_id", L), ("physio_id", L), ("sub_physio_id", L),
    ("label", S), ("sub_label", S), ("unit_label", S),
)
# Optional columns a site can switch on in the numeric export.
NUMERIC_DEF_EXTENDED = (
    ("is_aperiodic", B), ("validity", I), ("lower_limit", D), ("upper_limit", D),
    ("is_manual", B), ("max_values", I), ("scale", I),
)
NUMERIC_DEF = _struct(*NUMERIC_DEF_CORE, *NUMERIC_DEF_EXTENDED)
NUMERIC_VALUE = _struct(
    ("patient_id", S), ("numeric_id", L), ("ts", TS), ("sequence_number", L), ("value", D)
)

WAVE_DEF = _struct(
    ("id", L), ("ts", TS), ("base_physio_id", L), ("physio_id", L), ("label", S),
    ("unit_label", S), ("unit_code", L), ("channel", I), ("sample_period", I),
    ("is_slow_wave", B), ("scale_lower", I), ("scale_upper", I),
    ("calibration_scaled_lower", I), ("calibration_scaled_upper", I),
    ("calibration_abs_lower", D), ("calibration_abs_upper", D), ("calibration_type", I),
    ("ecg_lead_placement", I), ("low_edge_frequency", D), ("high_edge_frequency", D),
    ("is_derived", B),
)
WAVE_SAMPLE = _struct(
    ("patient_id", S), ("wave_id", L), ("ts", TS), ("sequence_number", L), ("wave_samples", BIN)
)

ALLOWLIST = _struct(("lifetime_id", S))

REGISTRY = _struct(("subject_no", L), ("id_key", S), ("lifetime_id", S), ("day_offset", I))
CURSORS = _struct(
    ("subject_no", L), ("extract", S), ("ts", TS), ("sequence_number", L), ("signal_id", L)
)
SOURCE_FILES = _struct(("path", S), ("modification_time", TS), ("length", L), ("content", BIN))
MANIFEST = _struct(
    ("rel_path", S), ("size", L), ("sha256", S), ("encrypted", B), ("run_id", S)
)

SCHEMAS: dict[str, T.StructType] = {
    "patient_state": PATIENT_STATE,
    "patient_attribute": PATIENT_ATTRIBUTE,
    "patient_list": PATIENT_LIST,
    "numeric_def": NUMERIC_DEF,
    "numeric_value": NUMERIC_VALUE,
    "wave_def": WAVE_DEF,
    "wave_sample": WAVE_SAMPLE,
    "allowlist": ALLOWLIST,
    "registry": REGISTRY,
    "registry_restored": REGISTRY,
    "cursors": CURSORS,
    "source_files": SOURCE_FILES,
    "manifest": MANIFEST,
}

# Wave metadata columns after ts, in export order.
WAVE_DEF_FIELDS = tuple(f.name for f in WAVE_DEF.fields if f.name not in ("id", "ts"))
NUMERIC_DEF_FIELDS = tuple(n for n, _ in NUMERIC_DEF_CORE if n not in ("id", "ts"))
NUMERIC_DEF_EXTENDED_FIELDS = tuple(n for n, _ in NUMERIC_DEF_EXTENDED)
