"""Generation of the full set of dirty tables used to exercise and test the cleaning jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, struct

from scourline.operators.frames import union_with_source_tag
from scourline.plans import call_job, job
from scourline.plans.defects import scenarios
from scourline.plans.reshaping.combined import denormalize
from scourline.plans.reshaping.nested import pack_lists
from scourline.session import run_concurrently
from scourline.sources.tables import read_table
from scourline.sources.warehouse import RAW, REPORTS, Table, Warehouse

# Defective rows are identified either by a SQL predicate or by comparison with the source row that has the same key.
_DEFECT_PREDICATES = {
    scenarios.inject_duplicates: "copy_number > 0",
    scenarios.inject_orphans: "injected",
    scenarios.inject_bad_emails: "defect != 0",
    scenarios.inject_out_of_range: "defect != ''",
    scenarios.inject_special_text: "kind != 'none'",
    scenarios.inject_text_types: "true",
    scenarios.inject_date_formats: "true",
    pack_lists: "true",
    denormalize: "true",
}
_SOURCE_TABLES = {
    scenarios.inject_nulls: "customer",
    scenarios.inject_casing: "part",
    scenarios.inject_whitespace: "part",
}


@job
def inject_all(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    seed: int = 42,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each defect scenario's output to a table of the same name, and report total and defective row counts."""
    warehouse = Warehouse(spark, destination)

    def store_and_count(scenario: Callable[..., DataFrame]) -> tuple[str, DataFrame]:
        df = call_job(scenario, spark, source, seed=seed, run_time=run_time)
        stored_df = warehouse.store(Table(RAW, scenario.__name__, df))
        if scenario in _DEFECT_PREDICATES:
            is_defective = expr(_DEFECT_PREDICATES[scenario])
        else:
            source_df = read_table(spark, source, _SOURCE_TABLES[scenario])
            join_key, *value_columns = [
                name for name in stored_df.columns if name in source_df.columns
            ]
            stored_df = stored_df.join(
                source_df.select(join_key, struct(*value_columns).alias("original")),
                join_key,
            )
            is_defective = struct(*value_columns) != col("original")
        counts = stored_df.agg(
            count("*").alias("stored_rows"),
            count_if(is_defective).alias("damaged_rows"),
        )
        return scenario.__name__, counts

    counts_by_scenario = dict(
        run_concurrently(spark, store_and_count, [*_DEFECT_PREDICATES, *_SOURCE_TABLES])
    )
    return warehouse.store(
        Table(
            REPORTS,
            "injected_defects",
            union_with_source_tag(counts_by_scenario, "table_name"),
        )
    )
