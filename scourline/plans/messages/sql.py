"""DuckDB reference queries for the expected output of the message jobs."""

from __future__ import annotations

from scourline.plans.diagnostics.sql import USERNAMES
from scourline.plans.sql import EMAIL_PATTERN, concat_matching_names

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"


def parse_strict_json(expr: str) -> str:
    """Return SQL that parses strict JSON, or yields NULL.

    DuckDB's own parser also accepts NaN, trailing commas and duplicate keys.
    """
    without_strings = rf"""regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    when_valid = rf"CASE WHEN json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[]}}]|nan|inf')"
    document = f"({when_valid} THEN {expr}::JSON END)"
    has_distinct_keys = (
        f"(SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree({document}))"
    )
    return f"CASE WHEN {has_distinct_keys} THEN {document} END"


def parse_json_object(expr: str) -> str:
    """Like :func:`parse_strict_json`, but accept only JSON objects."""
    return rf"CASE WHEN regexp_matches({expr}, '^\s*[{{]') THEN {parse_strict_json(expr)} END"


def string_at(path: str, doc: str = "doc") -> str:
    """Return SQL that extracts the string at a JSON path."""
    return f"(CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN {doc} ->> '$.{path}' END)"


def number_at(path: str, doc: str = "doc", data_type: str = "DOUBLE") -> str:
    """Return SQL that extracts the number at a JSON path."""
    cast_expr = f"try_cast({doc} ->> '$.{path}' AS {data_type})"
    return f"(CASE WHEN json_type({doc}, '$.{path}') IN {_NUMBER_TYPES} THEN {cast_expr} END)"


def integer_at(path: str) -> str:
    """Return SQL that extracts the integer literal at a JSON path."""
    return (
        rf"try_cast(regexp_extract((doc -> '$.{path}')::VARCHAR, '^-?\d+$') AS BIGINT)"
    )


def select_topic_messages(topic: str) -> str:
    """Return a subquery of a topic's deduplicated messages, with the parsed payload as ``doc``."""
    messages_query = f"SELECT DISTINCT * FROM queue_messages WHERE topic = '{topic}'"
    return f"(SELECT *, {parse_json_object('payload')} AS doc FROM ({messages_query}))"


def _is_present(path: str) -> str:
    return f"json_type(doc, '$.{path}') <> 'NULL'"


_EVENTS = f"(SELECT * FROM {select_topic_messages('events')} WHERE doc IS NOT NULL)"
_VALUE_TYPE = f"""CASE WHEN type IN {_NUMBER_TYPES} THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
    WHEN type = 'BOOLEAN' THEN 'bool' ELSE lower(type) END"""

_EVENT_ERRORS = concat_matching_names(
    **{
        "event_id": f"coalesce({string_at('event_id')}, '') = ''",
        "type": f"coalesce({string_at('type')}, '') NOT IN ('view', 'order', 'payment', 'auth', 'refund')",
        "user.id": "NOT coalesce(regexp_full_match((doc -> '$.user.id')::VARCHAR, '[1-9][0-9]*'), false)",
        "user.email": f"""{_is_present("user.email")}
            AND NOT regexp_full_match(coalesce({string_at("user.email")}, ''), '{EMAIL_PATTERN}')""",
        "amount": f"{_is_present('amount')} AND coalesce({number_at('amount')}, -1) < 0",
        "items": "json_type(doc, '$.items') NOT IN ('NULL', 'ARRAY')",
    }
)
VALIDATED_EVENTS = f"""
SELECT message_id, errors = '' AS is_valid, errors
FROM (SELECT message_id, if(doc IS NULL, 'not_object', {_EVENT_ERRORS}) AS errors FROM {select_topic_messages("events")})
"""

AMOUNTS_PER_ITEM = f"""
SELECT message_id, CASE WHEN given IS NULL THEN 'amount' WHEN items IS NULL THEN 'divide' END AS failed_step,
    coalesce(given, 0) AS amount, coalesce(given / items, 0) AS amount_per_item
FROM (
    SELECT message_id, {number_at("amount")} AS given, nullif(json_array_length(doc, '$.items'), 0) AS items
    FROM {_EVENTS} WHERE strlen(payload) <= 400
)
"""

_BUSINESS_FIELDS = ", ".join(
    f"{string_at(path)}, {number_at(path)}, {number_at(path, data_type='HUGEINT')}"
    for path in ("type", "time", "user.id", "amount", "url")
)
DUPLICATE_EVENT_GROUPS = f"WITH parsed AS {_EVENTS} " + " UNION ALL ".join(
    f"""
    SELECT '{strategy}' AS strategy, first(parsed.message_id ORDER BY received_at, parsed.message_id) AS message_id,
        count(*) AS copies
    FROM parsed GROUP BY {key}"""
    for strategy, key in {
        "content": "payload",
        "fingerprint": _BUSINESS_FIELDS,
        "id": f"{string_at('event_id')}, CASE WHEN {string_at('event_id')} IS NULL THEN parsed.message_id END",
    }.items()
)

ROUTED_EVENTS = f"""
SELECT * FROM (
    SELECT message_id, unnest([
        CASE WHEN {string_at("type")} = 'payment' THEN 'fraud' END,
        CASE WHEN {number_at("amount")} > 10000 THEN 'large_transactions' END,
        CASE WHEN {string_at("type")} = 'auth' THEN 'security'
            WHEN {string_at("priority")} = 'high' THEN 'priority_events'
            WHEN {string_at("region")} = 'eu' THEN 'eu_events' WHEN {string_at("region")} = 'us' THEN 'us_events' END
    ]) AS destination FROM {_EVENTS}
) WHERE destination IS NOT NULL
"""

ENRICHED_EVENTS = f"""
SELECT message_id, parsed.user_id, users.user_id IS NOT NULL AS user_known, coalesce(username, 'unknown') AS username,
    CASE code WHEN 'US' THEN 'United States' WHEN 'GB' THEN 'United Kingdom' WHEN 'DE' THEN 'Germany'
        WHEN 'FR' THEN 'France' ELSE code END AS country_name
FROM (SELECT message_id, {integer_at("user.id")} AS user_id, {string_at("user.country")} AS code FROM {_EVENTS}) parsed
LEFT JOIN ({USERNAMES}) users ON parsed.user_id = users.user_id
"""

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
NORMALIZED_EVENT_TIMES = rf"""
WITH written AS (SELECT message_id, {integer_at("time")} AS number, {string_at("time")} AS text FROM {_EVENTS}),
instants AS (
    SELECT message_id, CASE
        WHEN number BETWEEN 0 AND 99999999999 THEN epoch_ms(number * 1000)
        WHEN number BETWEEN 0 AND 9999999999999 THEN epoch_ms(number)
        WHEN text LIKE '0000%' THEN NULL
        WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d( {_HOUR_MINUTE_PATTERN}:[0-5]\d|T{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?Z)')
            THEN try_cast(rtrim(text, 'Z') AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?[+-]{_HOUR_MINUTE_PATTERN}')
            THEN try_cast(text[:-7] AS TIMESTAMP)
                - to_minutes((text[-5:-4]::INT * 60 + text[-2:]::INT) * if(text[-6] = '-', -1, 1))
    END AS utc_time FROM written
)
SELECT message_id, utc_time,
    strftime(wall_clock, '%Y-%m-%dT%H:%M:%S-') || strftime(DATE '2000-01-01' + (utc_time - wall_clock), '%H:%M')
        AS local_text,
    time_bucket(INTERVAL 15 MINUTE, utc_time + INTERVAL 450 SECOND) AS rounded_time,
    utc_time + INTERVAL 1 MONTH AS expires_at
FROM (SELECT *, timezone('America/New_York', timezone('UTC', utc_time)) AS wall_clock FROM instants)
"""

CONFORMED_AMOUNTS = f"""
SELECT message_id, try_cast(round(exact * 100) AS INT) AS cents, try_cast(floor(exact) AS INT) AS floor_units,
    try_cast(ceil(exact) AS INT) AS ceil_units, cents IS NULL OR floor_units IS NULL OR ceil_units IS NULL AS overflow,
    log10(nullif(abs(amount), 0)) AS magnitude
FROM (
    SELECT message_id, {number_at("amount")} AS amount,
        CASE WHEN abs(amount) < 1e11 THEN {number_at("amount", data_type="DECIMAL(38, 24)")} END AS exact
    FROM {_EVENTS}
) WHERE amount IS NOT NULL
"""

ITEM_SUMMARIES = f"""
WITH baskets AS (
    SELECT message_id, [
        {{'sku': {string_at("sku", "item")}, 'qty': {number_at("qty", "item")}, 'price': {number_at("price", "item")}}}
        FOR item IN json_extract(doc, '$.items[*]')
    ] AS items FROM {_EVENTS} WHERE json_type(doc, '$.items') = 'ARRAY'
)
SELECT message_id, len(items)::INT AS item_count, len(kept)::INT AS kept_count, item_count = kept_count AS all_kept,
    coalesce(array_to_string(list_sort(list_distinct([item.sku FOR item IN kept])), ', '), '') AS skus,
    coalesce(list_sum([item.qty * item.price FOR item IN kept]), 0) AS total,
    list_min([item.price FOR item IN kept]) AS min_price, list_max([item.price FOR item IN kept]) AS max_price,
    len([item FOR item IN kept IF item.qty >= 5]) > 0 AS any_bulk
FROM (
    SELECT *, [item FOR item IN items IF item.sku NOTNULL AND item.qty > 0 AND item.price NOTNULL] AS kept FROM baskets
)
"""


def _build_json_nodes_cte(anchor_query: str, element_path: str) -> str:
    return f"""
    WITH RECURSIVE nodes(message_id, steps, json_path, node) AS (
        {anchor_query}
        UNION ALL
        SELECT message_id, list_append(steps, child.key),
            if(json_type(node) = 'ARRAY', {element_path}, concat_ws('.', json_path, child.key)),
            coalesce(child.value, 'null'::JSON)
        FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    ), typed AS (SELECT *, {_VALUE_TYPE} AS value_type FROM (SELECT *, json_type(node) AS type FROM nodes))"""


FLATTENED_EVENTS = f"""
{_build_json_nodes_cte(f"SELECT message_id, []::VARCHAR[], NULL::VARCHAR, doc FROM {_EVENTS}", "json_path || '.' || child.key")}
SELECT message_id, json_path, value_type,
    CASE WHEN value_type IN ('string', 'bool') THEN node ->> '$' END AS text_value,
    CASE WHEN value_type = 'number' THEN (node ->> '$')::DOUBLE END AS number_value
FROM typed
WHERE value_type NOT IN ('object', 'array') AND steps[:2] <> ['user', 'email']
    AND NOT (steps = ['region'] AND value_type = 'null')
UNION ALL
SELECT message_id, 'region', 'string', 'unknown', NULL FROM {_EVENTS} WHERE ({_is_present("region")}) IS NOT TRUE
"""

_MESSAGES = "(SELECT DISTINCT * FROM queue_messages)"
JSON_PROFILE = f"""
{_build_json_nodes_cte(f"SELECT message_id, []::VARCHAR[], '$', {parse_strict_json('payload')} FROM {_MESSAGES}", "json_path || '[]'")}
SELECT topic, json_path, coalesce(typed.value_type, 'invalid') AS value_type, count(*) AS value_count,
    count(DISTINCT message_id) AS message_count, min(received_at) AS first_seen
FROM typed JOIN {_MESSAGES} USING (message_id) GROUP BY ALL
"""
