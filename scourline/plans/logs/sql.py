"""DuckDB reference queries for the expected output of the syslog jobs."""

from __future__ import annotations

from scourline.plans.sql import unicode_lower

WELL_FORMED_LINES = r"""(
SELECT record_id, received_at, raw_text, try_cast(part.pri AS INT) AS pri, try_cast(part.ts AS TIMESTAMP) AS ts,
    part.host, part.app, try_cast(part.pid AS INT) AS pid, part.message
FROM (
    SELECT *, regexp_extract(raw_text,
        '(?s)^<(\d{1,3})>(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:[0-5]\d)Z '
            || '([^ ]+) ([^ :\[\]]+)(?:\[(\d{1,9})\])?: (.*)$',
        ['pri', 'ts', 'host', 'app', 'pid', 'message']) AS part
    FROM device_logs WHERE feed = 'syslog'
) WHERE pri <= 191 AND year(ts) > 0
)"""

PARSED_SYSLOG = f"""
SELECT record_id, ts IS NULL AS is_malformed, pri, pri // 8 AS facility, pri % 8 AS severity, ts, host, app, pid,
    message, CASE WHEN app = 'NETWORK-DEVICE' THEN 'industrial' WHEN app = 'cloudmgrd' THEN 'cloud'
        WHEN app IN ('hvkernel', 'hostd', 'mgmtd') THEN 'hypervisor' WHEN app IS NOT NULL THEN 'other' END AS dialect
FROM device_logs LEFT JOIN {WELL_FORMED_LINES} USING (record_id) WHERE feed = 'syslog'
"""


def _group(column: str, pattern: str, group_index: int) -> str:
    return (
        f"nullif(regexp_extract({column}, $re$(?s)^{pattern}$$re$, {group_index}), '')"
    )


def _extract_event_field(*capture_groups: tuple[str, int]) -> str:
    return (
        "coalesce("
        + ", ".join(
            _group("event", pattern, group_index)
            for pattern, group_index in capture_groups
        )
        + ")"
    )


_HEADER_PATTERN = r"%([A-Z_]+)-(\d)-(([A-Z_]+): .*)"
_LINK_STATE_PATTERN = "LINK_STATE_CHANGE: Port ([^ ]+) changed state to ([^ ]+)"
_CRC_ERROR_PATTERN = r"ERRORS: CRC errors detected on port ([^ ]+) \(errors=(\d{1,9})\)"
_PLC_COMM_LOSS_PATTERN = (
    "PLC_COMM_LOSS: Lost communication with PLC at ([^ ]+) over ([^ ]+)"
)
_PORT_SCAN_PATTERN = (
    "PORT_SCAN_DETECTED: Potential scan from ([^ ]+) to ([^ ]+) on ([^ ]+)"
)
_LOGIN_FAILED_PATTERN = (
    "LOGIN_FAILED: User '([^ ]+)' failed login from ([^ ]+) via ([^ ]+)"
)
_LOGIN_SUCCESS_PATTERN = (
    "LOGIN_SUCCESS: User '([^ ]+)' logged in from ([^ ]+) via ([^ ]+)"
)
INDUSTRIAL_EVENTS = f"""
SELECT record_id, ts, host, {_group("message", _HEADER_PATTERN, 1)} AS event_class,
    {_group("message", _HEADER_PATTERN, 2)}::INT AS level, {_group("message", _HEADER_PATTERN, 4)} AS mnemonic,
    {_extract_event_field(*((pattern, 0) for pattern in (_LINK_STATE_PATTERN, _CRC_ERROR_PATTERN, _PLC_COMM_LOSS_PATTERN, _PORT_SCAN_PATTERN, _LOGIN_FAILED_PATTERN, _LOGIN_SUCCESS_PATTERN)))} IS NOT NULL AS matched,
    {_extract_event_field((_LINK_STATE_PATTERN, 1), (_CRC_ERROR_PATTERN, 1))} AS port, {_extract_event_field((_LINK_STATE_PATTERN, 2))} AS state,
    {_extract_event_field((_CRC_ERROR_PATTERN, 2))}::INT AS crc_errors, {_extract_event_field((_PORT_SCAN_PATTERN, 1), (_LOGIN_FAILED_PATTERN, 2), (_LOGIN_SUCCESS_PATTERN, 2))} AS src_ip,
    {_extract_event_field((_PLC_COMM_LOSS_PATTERN, 1), (_PORT_SCAN_PATTERN, 2))} AS dst_ip,
    {_extract_event_field((_PLC_COMM_LOSS_PATTERN, 2), (_PORT_SCAN_PATTERN, 3), (_LOGIN_FAILED_PATTERN, 3), (_LOGIN_SUCCESS_PATTERN, 3))} AS protocol,
    {_extract_event_field((_LOGIN_FAILED_PATTERN, 1), (_LOGIN_SUCCESS_PATTERN, 1))} AS user_name
FROM (SELECT *, {_group("message", _HEADER_PATTERN, 3)} AS event FROM {WELL_FORMED_LINES} WHERE app = 'NETWORK-DEVICE')
"""

_TASK_PATTERN = r"\[Originator@6876 sub=([^ ]+) opID=([^ ]+)\] \[User ([^ ]+)\] ([^ ]+) on ([^ ]+) \(([^ ]+)\), TaskId=(task-\d+)"
_TASK_FIELDS = ("subsystem", "op_id", "user_name", "action", "vm", "status", "task_id")
CLOUD_EVENTS = f"""
SELECT record_id, ts, host, pid, {_group("message", _TASK_PATTERN, 0)} IS NOT NULL AS matched,
    {", ".join(f"{_group('message', _TASK_PATTERN, group_index)} AS {name}" for group_index, name in enumerate(_TASK_FIELDS, 1))}
FROM {WELL_FORMED_LINES} WHERE app = 'cloudmgrd'
"""

_STORAGE_ERROR_PATTERN = r'hvkernel cpu(\d{1,9}): StorageIO Cmd\(0x([0-9a-fA-F]{8})\) from world (\d{1,9}) to dev "([^ ]+)" failed'
_CONSOLE_LOGIN_PATTERN = (
    r"hostd hostd\[(\d{1,9})\]: Event: User ([^ ]+)@([^ @]+) logged in via Console"
)
_CONFIG_UPDATE_PATTERN = r"mgmtd mgmtd\[(\d{1,9})\]: VM '(.+)' config updated"
HYPERVISOR_EVENTS = f"""
SELECT record_id, ts, host, app,
    CASE WHEN {_extract_event_field((_STORAGE_ERROR_PATTERN, 0))} IS NOT NULL THEN 'storage_failure'
        WHEN {_extract_event_field((_CONSOLE_LOGIN_PATTERN, 0))} IS NOT NULL THEN 'console_login'
        WHEN {_extract_event_field((_CONFIG_UPDATE_PATTERN, 0))} IS NOT NULL THEN 'config_update' ELSE 'other' END AS kind,
    {_extract_event_field((_STORAGE_ERROR_PATTERN, 1))}::INT AS cpu, ('0x' || {_extract_event_field((_STORAGE_ERROR_PATTERN, 2))})::BIGINT AS command,
    {_extract_event_field((_STORAGE_ERROR_PATTERN, 3))}::INT AS world, {_extract_event_field((_STORAGE_ERROR_PATTERN, 4))} AS device,
    {_extract_event_field((_CONSOLE_LOGIN_PATTERN, 1), (_CONFIG_UPDATE_PATTERN, 1))}::INT AS pid, {_extract_event_field((_CONSOLE_LOGIN_PATTERN, 2))} AS user_name,
    {_extract_event_field((_CONSOLE_LOGIN_PATTERN, 3))} AS client_ip, {_extract_event_field((_CONFIG_UPDATE_PATTERN, 2))} AS vm
FROM (SELECT *, app || ' ' || message AS event FROM {WELL_FORMED_LINES} WHERE app IN ('hvkernel', 'hostd', 'mgmtd'))
"""

TRIAGED_LINES = f"""
SELECT record_id, ts, host, app, message,
    coalesce(CASE WHEN app = 'NETWORK-DEVICE' THEN {_group("message", _HEADER_PATTERN, 2)}::INT END, pri % 8) AS level,
    CASE WHEN level <= 3 THEN 'critical' WHEN level = 4 THEN 'warning' ELSE 'info' END AS tier,
    {unicode_lower("split_part(host, '-', 1)")} AS site,
    CASE WHEN site IN ('alv', 'bru') THEN 'eu' WHEN site IN ('cor', 'dax') THEN 'us' WHEN site = 'eln' THEN 'apac'
        ELSE 'unknown' END AS region
FROM {WELL_FORMED_LINES} WHERE level < 7
"""

CLOUD_TASK_OUTCOMES = f"""
SELECT task_id, last(action ORDER BY ts, record_id) AS action, last(vm ORDER BY ts, record_id) AS vm,
    last(status ORDER BY ts, record_id) AS status, count(*) AS reports,
    count(*) FILTER (status = 'error') AS error_reports, min(ts) AS first_ts, max(ts) AS last_ts,
    date_diff('second', min(ts), max(ts)) AS duration_seconds
FROM ({CLOUD_EVENTS})
WHERE matched AND record_id IN (SELECT min(record_id) FROM device_logs WHERE feed = 'syslog' GROUP BY raw_text)
GROUP BY task_id
"""
