"""Sequential Python reference implementations for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Hashable, Iterable
from datetime import datetime, timedelta
from typing import Any
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import source_rows

INVALID = object()


def parse_strict_json(text: str | None) -> Any:
    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=require_unique_keys, parse_constant=reject
        )
    except (TypeError, ValueError):
        return INVALID


def get_typed_field(document: Any, key: str, *types: type) -> Any:
    value = document.get(key) if isinstance(document, dict) else None
    return value if type(value) in types else None


def parse_csv_rows(text: str) -> list[list[str]] | None:
    try:
        return [
            row for row in csv.reader(io.StringIO(text, newline=""), strict=True) if row
        ]
    except csv.Error:
        return None


def read_distinct_messages(source: str, topic: str) -> list[dict]:
    by_id = {
        row["message_id"]: row
        for row in source_rows(source, "queue_messages")
        if row["topic"] == topic
    }
    return sorted(
        by_id.values(), key=lambda row: (row["received_at"], row["message_id"])
    )


def parse_xml_root(text: str, tag_name: str):
    try:
        root = minidom.parseString(text).documentElement
    except ExpatError:
        return None
    return root if root.tagName == tag_name else None


def get_child_elements(parents: Iterable, tag_name: str) -> list:
    return [
        child
        for parent in parents
        for child in parent.childNodes
        if child.nodeName == tag_name
    ]


def get_xml_text(elements: list) -> str:
    nodes = elements[0].childNodes if elements else []
    return "".join(
        node.data
        for node in nodes
        if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)
    )


def parse_windows_event(text: str) -> dict:
    root = parse_xml_root(text, "Event")
    if root is None:
        return {"is_malformed": True}
    data_elements = get_child_elements(get_child_elements([root], "EventData"), "Data")

    def get_system_field(name, attribute=None):
        elements = get_child_elements(get_child_elements([root], "System"), name)
        return (
            elements[0].getAttribute(attribute)
            if attribute and elements
            else get_xml_text(elements)
        )

    def get_data_field(name):
        return get_xml_text(
            [
                element
                for element in data_elements
                if element.getAttribute("Name") == name
            ]
        )

    raw_fields = {
        "provider": get_system_field("Provider", "Name"),
        "event_id": get_system_field("EventID"),
        "ts": get_system_field("TimeCreated", "SystemTime"),
        "channel": get_system_field("Channel"),
        "computer": get_system_field("Computer"),
        "user_name": get_data_field("SubjectUserName"),
        "user_domain": get_data_field("SubjectDomainName"),
        "logon_type": get_data_field("LogonType"),
        "ip_address": get_data_field("IpAddress"),
        "ip_port": get_data_field("IpPort"),
    }
    event = {name: value.strip(" \t\r\n") or None for name, value in raw_fields.items()}
    for name in ("event_id", "logon_type", "ip_port"):
        event[name] = (
            int(event[name]) if re.fullmatch("[0-9]{1,9}", event[name] or "") else None
        )
    return event | {"is_malformed": False, "ts": utc_time(event["ts"] or "")}


def utc_time(text: str) -> datetime | None:
    try:
        return (
            datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") if len(text) == 20 else None
        )
    except ValueError:
        return None


def find_connected_components(groups: Iterable[Iterable[Hashable]]) -> dict:
    """Map each node to the set of nodes in its connected component. Nodes in the same group are connected."""
    components: dict = {}
    for group in groups:
        merged = set().union(*(components.get(node, {node}) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def simulate_cache(commands: Iterable[tuple], ttl: timedelta) -> list[tuple]:
    """Replay ``(time, key, op, value)`` commands in order and return the ``(outcome, result)`` of each."""
    entries, outcomes = {}, []
    for time, key, op, value in commands:
        is_live = key in entries and time < entries[key][0] + ttl
        is_valid_command = op in ("get", "exists", "delete") or (
            op in ("set", "add") and value is not None
        )
        if key is None or not is_valid_command:
            outcomes.append(("invalid", None))
        elif op == "set" or (op == "add" and not is_live):
            entries[key] = (time, value)
            outcomes.append(("stored", None))
        elif op == "delete":
            entries.pop(key, None)
            outcomes.append(("deleted", None))
        elif op == "add":
            outcomes.append(("conflict", None))
        else:
            outcomes.append(
                (
                    "found" if is_live else "missing",
                    entries[key][1] if is_live and op == "get" else None,
                )
            )
    return outcomes


def parse_reading(payload: str) -> dict | None:
    document = parse_strict_json(payload)
    root = parse_xml_root(payload, "record")
    if isinstance(document, dict):
        source_format = "json"
        values = [
            get_typed_field(document, name, str)
            for name in ("device", "metric", "reading")
        ]
    elif root:
        field_names = ("device", "metric", "reading")
        source_format = "xml"
        values = [
            get_xml_text(get_child_elements([root], name)) for name in field_names
        ]
    else:
        rows = parse_csv_rows(payload) or []
        if (
            len(rows) != 2
            or rows[0] != ["device", "metric", "reading"]
            or len(rows[1]) != 3
        ):
            return None
        source_format, values = "csv", rows[1]
    is_numeric_string = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", values[2] or "")
    raw_reading = (
        values[2]
        if is_numeric_string
        else get_typed_field(document, "reading", int, float)
    )
    record = {
        "device": values[0] or None,
        "metric": values[1] or None,
        "reading": None if raw_reading is None else float(raw_reading),
    }
    return record | {"source_format": source_format, "as_json": json.dumps(record)}
