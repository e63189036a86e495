"""Helpers for building small source tables and comparing results."""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scourline.sources.tables import SCHEMAS, table_path

JSON_COLUMNS = {"original_data", "element_json", "as_json"}


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, filling omitted columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_source_tables(base_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the tables as Parquet files in a source directory and return its path."""
    source_dir = base_dir / "source"
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), table_path(str(source_dir), name)
        )
    return str(source_dir)


def source_rows(source: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(table_path(source, table)).to_pylist()


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence | Mapping]) -> None:
    """Assert that rows match, ignoring order but counting duplicates. JSON columns are compared by parsed value."""
    columns = df.columns

    def normalize_row(row: Sequence | Mapping) -> tuple:
        values = (
            [row.get(name) for name in columns] if isinstance(row, Mapping) else row
        )
        return tuple(
            _to_hashable(
                json.loads(value)
                if name in JSON_COLUMNS and value is not None
                else value
            )
            for name, value in zip(columns, values, strict=True)
        )

    actual_counts = Counter(map(normalize_row, records(df)))
    expected_counts = Counter(map(normalize_row, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{columns}\n{len(unexpected)} unexpected: {sorted(unexpected, key=repr)[:4]}"
        f"\n{len(missing)} missing: {sorted(missing, key=repr)[:4]}"
    )


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    expected = run_sql(source, sql)
    assert df.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert_rows_equal(df, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_input_records_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run an action and return each stage's input record count (rows for file scans, batches for cache scans)."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForTag(job_tag),
    )
    stages = map(
        sc.statusStore().lastStageAttempt,
        sorted({stage_id for job in jobs for stage_id in job.stageIds}),
    )
    return [stage.inputRecords() for stage in stages if stage.numCompleteTasks()]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _to_hashable(value: Any) -> Any:
    if isinstance(value, float):
        return f"{value + 0.0:.12g}"
    if isinstance(value, dict):
        return tuple(sorted((key, _to_hashable(item)) for key, item in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return value
