"""The study's input tables: names, required columns and a validating reader.

Every job reads its inputs through :func:`read_table`, which checks that the columns
the job depends on are present with the expected types before any plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Required columns and their Spark types, per input table.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "behavior_events": {
        "seq": "bigint", "observation": "string", "event_type": "string", "behavior": "string",
        "modifier_1": "string", "modifier_2": "string", "modifier_3": "string", "comment": "string",
        "date_time_absolute": "timestamp_ntz", "time_relative_hms": "string",
        "time_relative_sf": "double", "duration_sf": "double",
    },
    "session_log": {
        "id": "bigint", "do": "bigint", "start_month": "bigint", "start_day": "bigint",
        "start_year": "bigint", "start_time": "string", "stop_time": "string",
    },
    "step_events": {
        "seq": "bigint", "observation": "string", "time_relative_hms": "string",
        "time_relative_hmsf": "string", "behavior": "string", "event_type": "string",
        "date_time_absolute": "timestamp_ntz",
    },
    "accel_samples": {"file_name": "string", "sample_time": "string", "x": "double", "y": "double", "z": "double"},
    "device_a_epochs": {"file_name": "string", "epoch_time": "string", "bicycling": "double"},
    "device_b_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "coded_seconds": {
        "id": "string", "do_session": "string", "day": "string", "actual_time": "string",
        "updated_activity": "string", "primary_posture": "string", "broad_activity": "string",
    },
    "range_overrides": {
        "id": "bigint", "observation": "bigint", "from_ts": "timestamp_ntz", "to_ts": "timestamp_ntz",
        "column": "string", "value": "string", "priority": "bigint",
    },
    "session_cuts": {"id": "bigint", "do": "bigint", "cut_ts": "timestamp_ntz"},
    "activity_codebook": {
        "label": "string", "match": "string", "code": "string", "broad_domain": "string",
        "reporting_domain": "string", "truth_class": "string",
    },
    "posture_codebook": {
        "label": "string", "match": "string", "code": "string", "broad_class": "string",
        "reporting_class": "string", "sedentary_flag": "string", "walking_flag": "string",
    },
}

# Timestamps may arrive zone-less or zoned; both are read as zone-less instants.
_COMPATIBLE = {"timestamp_ntz": {"timestamp_ntz", "timestamp"}, "bigint": {"bigint", "int"}}


class SchemaError(ValueError):
    """An input lacks a required column or has it with an unusable type."""


def validate_schema(df: DataFrame, name: str, required: dict[str, str] | None = None) -> DataFrame:
    """Raise :class:`SchemaError` unless ``df`` has every required column of table ``name``.

    Compatible types are cast to the canonical one, so downstream plans see one schema.
    """
    required = required if required is not None else TABLE_SCHEMAS[name]
    types = dict(df.dtypes)
    missing = [c for c in required if c not in types]
    if missing:
        raise SchemaError(f"{name}: missing required columns {missing}")
    casts = []
    for col, want in required.items():
        have = types[col]
        if have == want:
            continue
        if have not in _COMPATIBLE.get(want, {want}):
            raise SchemaError(f"{name}.{col}: expected {want}, found {have}")
        casts.append(col)
    if casts:
        df = df.withColumns({c: df[c].cast(required[c]) for c in casts})
    return df


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` and validate it.

    A table is one Parquet dataset or, where there is none, headed CSV as ``<name>.csv``: its
    columns are then read as the table's types, and text that does not parse becomes NULL.
    """
    path = table_path(root, name)
    if name in TABLE_SCHEMAS and not path_exists(spark, path) and path_exists(spark, csv_path(root, name)):
        return read_csv_table(spark, csv_path(root, name), name)
    df = spark.read.parquet(path)
    return validate_schema(df, name) if name in TABLE_SCHEMAS else df


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headed CSV edition of table ``name``; columns are found by name, in any order.

    An empty field is null, a quoted empty one is empty text. Since texts may hold line breaks, one
    task reads each file.
    """
    # The reader gives empty fields the null marker's text first, so that must be one no field holds.
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": "\u0001null\u0001", "emptyValue": ""}
    text = spark.read.options(**options).csv(path)
    required = TABLE_SCHEMAS[name]
    if missing := [c for c in required if c not in text.columns]:
        raise SchemaError(f"{name}: missing required columns {missing}")
    return text.select(*[F.expr(f"try_cast(`{c}` AS {kind})").alias(c) for c, kind in required.items()])
