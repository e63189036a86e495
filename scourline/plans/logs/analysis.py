"""Jobs that analyze parsed logs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    struct,
    substring_index,
    to_date,
    when,
)

from scourline.functions.columns import (
    first_matching_name,
    lookup_code,
    concat_matching_names,
)
from scourline.functions.dates import floor_time
from scourline.operators import logs
from scourline.operators.dedupe import fingerprint
from scourline.operators.frames import union_with_source_tag
from scourline.operators.joins import join_parent
from scourline.operators.templates import mine_templates
from scourline.plans import job
from scourline.plans.cleaning.users import read_usernames
from scourline.plans.logs.parsing import read_feed
from scourline.sources.scratch import computed_once
from scourline.sources.tables import read_table
from scourline.sources.warehouse import (
    CLEAN,
    EXPORTS,
    REJECTED,
    REPORTS,
    Table,
    Warehouse,
)

# Maximum numeric severity level of each alert tier; higher levels are debug output.
SEVERITY_TIERS = {"critical": 3, "warning": 4, "info": 6}
SITE_REGIONS = {"alv": "eu", "bru": "eu", "cor": "us", "dax": "us", "eln": "apac"}
FAILED_LOGON_EVENT = 4625


@job
def triage_logs(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Drop debug lines, add site and region, and write an alerts table partitioned by tier and a daily archive.

    Network devices report their actual level in the message, which overrides the syslog severity.
    Malformed lines are quarantined.
    """
    parsed_df = logs.add_industrial_header(
        logs.parse_syslog(read_feed(spark, source, "syslog"))
    )
    records_df = parsed_df.select(
        "record_id",
        "ts",
        "host",
        "app",
        "message",
        coalesce("level", "severity").alias("level"),
        when(col("is_malformed"), col("raw_text")).alias("raw_text"),
    )
    site = lower(substring_index("host", "-", 1))
    enrichment_columns = {
        "tier": first_matching_name(
            {
                tier: col("level") <= max_level
                for tier, max_level in SEVERITY_TIERS.items()
            }
        ),
        "site": site,
        "region": lookup_code(site, SITE_REGIONS, default="unknown"),
    }
    with computed_once(records_df):
        alerts_df = (
            records_df.drop("raw_text")
            .withColumns(enrichment_columns)
            .filter(isnotnull("tier"))
        )
        archive_df = alerts_df.withColumn("day", to_date("ts"))
        written_tables = Warehouse(spark, destination).store_all(
            Table(CLEAN, "log_alerts", alerts_df, partition_by=["tier"]),
            Table(
                EXPORTS,
                "log_archive",
                archive_df,
                ["day"],
                "json",
                {"compression": "gzip"},
            ),
            Table(
                REJECTED,
                "log_lines_malformed",
                records_df.select("record_id", "raw_text").dropna(),
            ),
        )
    return written_tables["log_alerts"]


@job
def failed_login_bursts(
    spark: SparkSession, source: str, min_failures: int = 5
) -> DataFrame:
    """Find users with at least ``min_failures`` failed logins in a clock hour across devices, servers and the portal."""
    syslog_df = read_feed(spark, source, "syslog").filter(
        col("raw_text").contains("LOGIN_FAILED")
    )
    device_failures_df = logs.parse_industrial_logs(syslog_df).filter(
        "matched AND mnemonic = 'LOGIN_FAILED'"
    )
    # Pre-filter because XML parsing is expensive: an event with neither the literal ID nor any escaping cannot match.
    candidate_events_df = read_feed(spark, source, "windows").filter(
        col("raw_text").rlike(f"{FAILED_LOGON_EVENT}|&#|<[!?]")
    )
    server_failures_df = logs.parse_windows_events(
        candidate_events_df.select("raw_text")
    ).filter(col("event_id") == FAILED_LOGON_EVENT)
    audit_failures_df = read_table(spark, source, "audit_log").filter(
        "action_type = 'LOGIN' AND status = 'failure'"
    )
    portal_failures_df = join_parent(
        audit_failures_df, read_usernames(spark, source), "user_id", "inner"
    )
    failures_by_source = {
        "audit": portal_failures_df.selectExpr(
            "username AS user_name", "created_at AS ts", "ip_address"
        ),
        "industrial": device_failures_df.selectExpr(
            "user_name", "ts", "src_ip AS ip_address"
        ),
        "windows": server_failures_df.select("user_name", "ts", "ip_address"),
    }
    return (
        union_with_source_tag(failures_by_source, "source")
        .dropna(subset=["user_name", "ts"])
        .groupBy(
            lower("user_name").alias("user_name"),
            floor_time(col("ts"), timedelta(hours=1)).alias("hour_start"),
        )
        .agg(
            count("*").alias("failures"),
            count_distinct(nullif(col("ip_address"), lit("-"))).alias("addresses"),
            concat_matching_names(
                {name: bool_or(col("source") == name) for name in failures_by_source}
            ).alias("sources"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
        .filter(col("failures") >= min_failures)
    )


@job
def cloud_task_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Return each cloud task's latest status and duration, handling late-arriving and duplicate status reports."""
    lines_df = logs.parse_cloud_logs(read_feed(spark, source, "syslog")).filter(
        "matched"
    )
    dedupe_keys = ["task_id", "ts", "action", "vm", "status", fingerprint(["raw_text"])]
    reports_df = lines_df.groupBy(*dedupe_keys).agg(
        F.min("record_id").alias("record_id")
    )
    tasks_df = reports_df.groupBy("task_id").agg(
        F.max(struct("ts", "record_id", "action", "vm", "status")).alias("last"),
        count("*").alias("reports"),
        count_if(col("status") == "error").alias("error_reports"),
        F.min("ts").alias("first_ts"),
    )
    return tasks_df.select(
        "task_id",
        "last.action",
        "last.vm",
        "last.status",
        "reports",
        "error_reports",
        "first_ts",
        col("last.ts").alias("last_ts"),
        (col("last.ts") - col("first_ts")).cast("bigint").alias("duration_seconds"),
    )


@job
def mine_log_templates(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Mine templates from syslog lines that no parser recognizes, as a starting point for new parsers.

    Returns one row per app and template, with the types of its variable fields, a regular expression that
    captures them, its line count and time range, and an example. Templates are mined from the message field;
    for malformed lines, the app is null and the whole raw line is used.
    """
    lines_df = logs.parse_syslog(read_feed(spark, source, "syslog"))
    unrecognized_df = lines_df.filter(
        ~logs.has_known_layout(col("app"), col("message"))
    ).withColumns(
        {
            "message": coalesce("message", "raw_text"),
            "ts": coalesce("ts", "received_at"),
        }
    )
    templates_df = mine_templates(
        unrecognized_df, source="app", message="message", time="ts"
    )
    return Warehouse(spark, destination).store(
        Table(REPORTS, "log_templates", templates_df)
    )
