"""DuckDB reference queries for the expected output of each streaming job after it processes a full table."""

from scourline.plans.cleaning.sql import GRADED_SALES
from scourline.plans.integrity.sql import MERGED_CUSTOMERS
from scourline.plans.logs.sql import WELL_FORMED_LINES
from scourline.plans.messages.sql import integer_at, select_topic_messages, string_at

SALES_DESTINATIONS = (
    f"SELECT destination, sale_id, validation_errors, severity FROM ({GRADED_SALES})"
)

ERROR_RECORDS = (
    "SELECT record_id, raw_text FROM device_logs WHERE contains(raw_text, 'ERROR')"
)

HOURLY_LOG_COUNTS = f"""
SELECT host, date_trunc('hour', ts) AS hour_start, count(*) FILTER (NOT late) AS records,
    count(*) FILTER (NOT late AND pri % 8 <= 3) AS severe_records, count(*) FILTER (late) AS late_records
FROM (SELECT *, received_at > ts + INTERVAL 2 HOUR AS late FROM {WELL_FORMED_LINES}) GROUP BY ALL
"""

HOURLY_THROTTLED_EVENTS = f"""
WITH RECURSIVE identified AS MATERIALIZED (
    SELECT {string_at("event_id")} AS event_id, {{'received_at': received_at, 'message_id': message_id}} AS arrival
    FROM {select_topic_messages("events")} WHERE event_id IS NOT NULL
), passed AS (
    SELECT event_id, min(arrival) AS arrival FROM identified GROUP BY event_id
    UNION ALL
    SELECT event_id, min(identified.arrival) FROM passed JOIN identified USING (event_id)
    WHERE identified.arrival.received_at >= passed.arrival.received_at + INTERVAL 1 HOUR GROUP BY event_id
)
SELECT arrival.message_id, event_id, arrival.received_at FROM passed
"""

LATEST_CUSTOMERS = f"""
WITH changes AS (SELECT {integer_at("customer_id")} AS id, received_at, message_id FROM {select_topic_messages("customers")})
SELECT customer_id, name, email, updated_at, max(message_id) AS last_message_id
FROM ({MERGED_CUSTOMERS}) LEFT JOIN changes ON id = customer_id AND received_at = updated_at
WHERE on_conflict = 'update' GROUP BY ALL
"""
