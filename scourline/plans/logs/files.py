"""Ingest and export log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, ltrim, to_date, when

from scourline.functions.text import matches
from scourline.operators import logs
from scourline.operators.frames import union_all
from scourline.plans import job
from scourline.sources.files import SOURCE_FILE, read_lines, read_xml_blocks
from scourline.sources.scratch import computed_once
from scourline.sources.tables import read_table
from scourline.sources.warehouse import CLEAN, EXPORTS, REJECTED, Table, Warehouse

EVENT_SEPARATOR = "\n\n\n"
SUCCESSFUL_LOGON_EVENT = 4624
# Syslog priority values for facility local0 with the severities notice and informational.
NOTICE, INFORMATIONAL = 133, 134


@job
def ingest_log_files(
    spark: SparkSession,
    syslog_pattern: str,
    windows_pattern: str,
    destination: str | None = None,
) -> DataFrame:
    """Load plain or compressed syslog files and rootless XML event files into a table partitioned by dialect and day.

    Malformed records are quarantined with their source file name. Returns the ``dialect``, ``ts``,
    ``host`` and ``raw_text`` of every record.
    """
    lines_df = logs.parse_syslog(read_lines(spark, syslog_pattern))
    events_df = logs.parse_windows_events(read_xml_blocks(spark, windows_pattern))
    events_df = events_df.withColumnRenamed("computer", "host").withColumn(
        "dialect", lit("windows")
    )
    with computed_once(union_all([lines_df, events_df])) as records_df:
        well_formed_df = (
            records_df.filter("NOT is_malformed")
            .drop("is_malformed")
            .withColumn("day", to_date("ts"))
        )
        malformed_df = records_df.filter("is_malformed").select(SOURCE_FILE, "raw_text")
        warehouse = Warehouse(spark, destination)
        # Write sequentially so the first write populates the cache. Concurrent writes could each parse
        # the same partition on different executors.
        written_tables = warehouse.store_all(
            Table(REJECTED, "log_records_malformed", malformed_df)
        )
        written_tables |= warehouse.store_all(
            Table(CLEAN, "log_records", well_formed_df, partition_by=["dialect", "day"])
        )
    return (
        union_all(written_tables.values())
        .select("dialect", "ts", "host", "raw_text")
        .fillna({"dialect": "malformed"})
    )


@job
def export_logs(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    host: str = "audit-1",
) -> DataFrame:
    """Export successful portal logins as log files in all four formats, for systems that only consume logs.

    Returns one row per login, with a column for each format.
    """
    logins_df = read_table(spark, source, "audit_log").filter(
        "action_type = 'LOGIN' AND status = 'success' AND created_at IS NOT NULL"
    )
    created_at = col("created_at")
    log_id = col("log_id")
    raw_ip = col("ip_address")
    user = coalesce(col("user_id").cast("string"), lit("-"))
    # Allow only IP address characters to prevent log injection (split or forged lines).
    sanitized_ip = when(matches(raw_ip, "[0-9a-fA-F.:]+"), raw_ip).otherwise("-")

    login_text = logs.INDUSTRIAL_TEXTS["LOGIN_SUCCESS"].render(
        user_name=user, src_ip=sanitized_ip, protocol="HTTPS"
    )
    industrial_message = logs.INDUSTRIAL_MESSAGE.render(
        event_class="AUTH", level=5, mnemonic="LOGIN_SUCCESS", text=login_text
    )
    cloud_message = logs.CLOUD_MESSAGE.render(
        subsystem="CloudTask",
        op_id=log_id,
        user_name=user,
        action="Login_Task",
        vm="portal",
        status="success",
        task_id=concat(lit("task-"), ltrim(log_id.cast("string"), lit("-"))),
    )
    hypervisor_message = logs.HYPERVISOR_MESSAGES["hostd"].render(
        pid=1, user_name=user, client_ip=sanitized_ip
    )
    rendered_columns = {
        "industrial_line": logs.render_syslog(
            NOTICE, created_at, host, "NETWORK-DEVICE", industrial_message
        ),
        "cloud_line": logs.render_syslog(
            INFORMATIONAL, created_at, host, "cloudmgrd", cloud_message, pid=1
        ),
        "hypervisor_line": logs.render_syslog(
            INFORMATIONAL, created_at, host, "hostd", hypervisor_message
        ),
        "windows_xml": logs.render_windows_event(
            created_at,
            provider="Portal-Audit",
            event_id=SUCCESSFUL_LOGON_EVENT,
            channel="Security",
            computer=host,
            user_name=user,
            ip_address=sanitized_ip,
        ),
    }
    rendered_df = logins_df.withColumns(rendered_columns).select(
        "log_id", *rendered_columns
    )

    def build_export_table(column: str) -> Table:
        options = {"lineSep": EVENT_SEPARATOR if column == "windows_xml" else "\n"}
        name = f"logins_{column.partition('_')[0]}"
        return Table(
            EXPORTS,
            name,
            rendered_df.select(column),
            file_format="text",
            options=options,
        )

    Warehouse(spark, destination).store_all(*map(build_export_table, rendered_columns))
    return rendered_df
