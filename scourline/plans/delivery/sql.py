"""DuckDB reference queries for the expected output of the delivery jobs."""

from scourline.plans.cleaning.sql import VALIDATED_SUBSCRIBERS
from scourline.sources.tables import DATABASE_EXTRACTS

ZONE_LISTINGS = " UNION ALL ".join(
    [
        f"SELECT 'after_setup' AS stage, 'raw' AS zone, '{table}' AS table_name, count(*) AS row_count FROM {table}"
        for table in DATABASE_EXTRACTS
    ]
    + [
        f"SELECT '{stage}', '{zone}', '{table}', count(*) FROM ({VALIDATED_SUBSCRIBERS}) WHERE destination = '{table}'"
        for stage in ("after_setup", "after_teardown")
        for zone, table in (
            ("clean", "subscribers_valid"),
            ("rejected", "subscribers_invalid_emails"),
        )
    ]
)

DAILY_AUDIT_SUMMARY = """
SELECT created_at::DATE AS log_date, action_type, status, count(*) AS entries, count(DISTINCT user_id) AS users,
    min(log_id) AS first_log_id, max(log_id) AS last_log_id
FROM audit_log GROUP BY ALL
"""

AUDIT_FAILURES = """
SELECT log_id, user_id, action_type, ip_address, created_at, status FROM audit_log WHERE status = 'failure'
"""

ARCHIVE_MANIFEST = """
SELECT topic, received_at::DATE AS archive_date, count(*) AS messages, count(*) - count(payload) AS null_payloads,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, min(message_id) AS first_message_id,
    max(message_id) AS last_message_id
FROM (SELECT DISTINCT * FROM queue_messages) GROUP BY ALL
"""

CONTACTS_PER_FILE_FORMAT = (
    "SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM raw_contacts"
)
