"""Job that runs the diagnostics and summarizes their findings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from scourline.operators.frames import union_with_source_tag, create_label_rows
from scourline.plans import current_run_time, job
from scourline.plans.diagnostics import findings
from scourline.session import run_concurrently
from scourline.sources.scratch import computed_once
from scourline.sources.warehouse import REPORTS, Table, Warehouse


@dataclass(frozen=True)
class _Diagnostic:
    run: Callable[..., DataFrame]
    # Names of the top-k arguments that limit the stored report; findings are counted without these limits.
    cuts: tuple[str, ...] = ()
    # Column holding the number of findings per result row. If unset, each row counts as one.
    weight: str | None = None


@job
def diagnose_all(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write each diagnostic's result to a report table of the same name and return the finding count for each."""
    run_time = run_time or current_run_time()
    warehouse = Warehouse(spark, destination)
    diagnostics = _build_diagnostics(run_time)

    def write_report_and_count(name: str) -> DataFrame:
        diagnostic = diagnostics[name]
        table = Table(REPORTS, name, diagnostic.run(spark, source))
        if not diagnostic.cuts:
            return warehouse.store(table).selectExpr(
                f"bigint({diagnostic.weight or 1}) AS weight"
            )
        # Spark reads the top-k rows from the cached full result, so the aggregation runs only once.
        with computed_once(
            diagnostic.run(spark, source, **dict.fromkeys(diagnostic.cuts))
        ) as all_findings:
            warehouse.store(table)
            return spark.range(1, numPartitions=1).selectExpr(
                f"bigint({all_findings.count()}) AS weight"
            )

    finding_counts = dict(
        zip(diagnostics, run_concurrently(spark, write_report_and_count, diagnostics))
    )
    summary = (
        union_with_source_tag(finding_counts, "diagnostic")
        .unionByName(
            create_label_rows(spark, "diagnostic", diagnostics),
            allowMissingColumns=True,
        )
        .groupBy("diagnostic")
        .agg(zeroifnull(F.sum("weight")).alias("findings"))
    )
    return warehouse.store(Table(REPORTS, "diagnostic_summary", summary))


def _build_diagnostics(run_time: datetime) -> dict[str, _Diagnostic]:
    return {
        "duplicate_rows": _Diagnostic(findings.duplicate_rows, cuts=("k",)),
        "duplicate_keys": _Diagnostic(findings.duplicate_keys, cuts=("k",)),
        "value_frequencies": _Diagnostic(
            findings.value_frequencies, cuts=("k", "schedule_k")
        ),
        "malformed_emails": _Diagnostic(findings.malformed_emails, cuts=("k",)),
        "redundancy_profile": _Diagnostic(findings.redundancy_profile, cuts=("k",)),
        "recent_activity": _Diagnostic(
            partial(findings.recent_activity, run_time=run_time), cuts=("k",)
        ),
        "case_variants": _Diagnostic(findings.case_variants),
        "whitespace_profile": _Diagnostic(findings.whitespace_profile),
        "list_length_histogram": _Diagnostic(findings.list_length_histogram),
        "special_characters": _Diagnostic(findings.special_characters),
        "coerced_join": _Diagnostic(findings.coerced_join),
        "null_profile": _Diagnostic(findings.null_profile, weight="null_rows"),
        "rule_violation_counts": _Diagnostic(
            partial(findings.rule_violation_counts, run_time=run_time),
            weight="violations",
        ),
        "orphan_counts": _Diagnostic(findings.orphan_counts, weight="orphan_rows"),
        "padded_key_count": _Diagnostic(
            findings.padded_key_count, weight="padded_keys"
        ),
    }
