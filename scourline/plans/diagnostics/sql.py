"""DuckDB reference queries for the expected output of the exact (non-approximate) diagnostics."""

from __future__ import annotations

from scourline.plans.cleaning.sql import CASING_EXPRESSIONS, TRIMMING
from scourline.plans.diagnostics.structure import (
    ENTITY_KEYS,
    KEY_COLUMNS,
    FOREIGN_KEY_COLUMNS,
    KEY_ALIASES,
)
from scourline.plans.sql import (
    RUN_TIME,
    unicode_lower,
    concat_matching_names,
    strip_whitespace,
)

USERNAMES = """
SELECT user_id, username FROM raw_users WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_id) = 1
"""

_DUPLICATE_ROWS = """
SELECT contact_id, first_name, last_name, email, count(*) AS occurrences FROM raw_contacts
GROUP BY ALL HAVING count(*) > 1 ORDER BY occurrences DESC, contact_id, first_name, last_name, email
"""
DUPLICATE_ROWS = f"{_DUPLICATE_ROWS} LIMIT 20"

_DUPLICATE_KEYS = """
SELECT user_id, username, email, count(*) AS occurrences FROM raw_users
GROUP BY ALL HAVING count(*) > 1 ORDER BY occurrences DESC, user_id, username, email
"""
DUPLICATE_KEYS = f"{_DUPLICATE_KEYS} LIMIT 20"

_VALUE_FREQUENCIES = """
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, raw_value)::INT
    AS frequency_rank, raw_value, count(*) AS occurrences
FROM (
    SELECT 'transaction_date' AS column_name, transaction_date AS raw_value FROM raw_transactions
    UNION ALL SELECT 'amount', amount FROM raw_transactions
    UNION ALL SELECT 'start_date', start_date FROM raw_schedules
) GROUP BY column_name, raw_value
"""
VALUE_FREQUENCIES = f"{_VALUE_FREQUENCIES} QUALIFY frequency_rank <= if(column_name = 'start_date', 30, 20)"

FORMAT_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name,
        regexp_replace(regexp_replace({column}, '[0-9]', '9', 'g'), '[A-Za-z]+', 'A', 'g') AS shape,
        count(*) AS occurrences, count(*) / (SELECT count(*) FROM {table}) AS share, min({column}) AS example
    FROM {table} GROUP BY shape"""
    for table, columns in {
        "raw_transactions": ("amount", "transaction_date", "account_id"),
        "raw_schedules": ("start_date", "end_date", "registration_deadline"),
    }.items()
    for column in columns
)

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows FROM raw_contacts"
    for name in "contact_id first_name last_name email company country address notes created_at".split()
)

CASE_VARIANTS = f"""
SELECT {unicode_lower("country")} AS normalized_country, count(DISTINCT country) AS case_variations, count(*) AS total_records
FROM raw_contacts GROUP BY ALL HAVING case_variations > 1
"""

WHITESPACE_PROFILE = f"""
SELECT sku, length(sku)::INT AS length_with_whitespace, length(trim(sku, ' '))::INT AS length_trimmed,
    length_with_whitespace - length_trimmed AS whitespace_chars,
    length_with_whitespace - length({strip_whitespace("sku")})::INT AS all_whitespace_chars
FROM raw_inventory WHERE sku <> {strip_whitespace("sku")}
"""

_MALFORMED_EMAILS = """
SELECT email, count(*) AS occurrences FROM raw_subscribers WHERE email IS NULL OR email NOT LIKE '%@%'
GROUP BY email ORDER BY occurrences DESC, email
"""
MALFORMED_EMAILS = f"{_MALFORMED_EMAILS} LIMIT 20"

RULE_VIOLATION_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS rule_name, count(*) AS violations FROM raw_sales WHERE {condition}"
    for name, condition in {
        "negative_prices": "unit_price < 0",
        "negative_quantities": "quantity < 0",
        "impossible_discounts": "discount_percent > 100",
        "future_dates": f"sale_date > {RUN_TIME}",
        "impossible_ages": "customer_age < 0 OR customer_age > 120",
        "invalid_ratings": "rating < 1 OR rating > 5",
    }.items()
)

LIST_LENGTH_HISTOGRAM = """
SELECT len(string_split(tags, ','))::INT AS num_tags, count(*) AS article_count FROM raw_articles WHERE tags <> ''
GROUP BY ALL
"""

SPECIAL_CHARACTERS = """
SELECT contact_id, last_name, length(last_name)::INT AS name_length FROM raw_contacts
WHERE contains(last_name, chr(65533)) OR contains(last_name, chr(10)) OR contains(last_name, chr(9))
"""

_REDUNDANCY_PROFILE = """
SELECT customer_id, customer_email, count(*) AS times_repeated, count(DISTINCT order_id) AS unique_orders
FROM wide_orders GROUP BY ALL ORDER BY times_repeated DESC, customer_id, customer_email
"""
REDUNDANCY_PROFILE = f"{_REDUNDANCY_PROFILE} LIMIT 10"

_RECENT_ACTIVITY = f"""
SELECT user_id, action_type, count(*) AS logins FROM audit_log
WHERE action_type = 'LOGIN' AND status = 'success' AND created_at > {RUN_TIME} - INTERVAL 7 DAY
GROUP BY ALL ORDER BY logins DESC, user_id
"""
RECENT_ACTIVITY = f"{_RECENT_ACTIVITY} LIMIT 10"

ORPHAN_COUNTS = """
SELECT 'customer_id' AS foreign_key, (SELECT count(*) FROM raw_sales) AS child_rows, count(*) AS orphan_rows
FROM raw_sales ANTI JOIN raw_contacts ON customer_id = contact_id
UNION ALL
SELECT 'product_id', (SELECT count(*) FROM raw_sales), count(*) FROM raw_sales ANTI JOIN wide_orders USING (product_id)
"""

PADDED_KEY_MATCHES = f"""
SELECT user_id AS int_id, account_id AS str_id, username AS account_name, amount
FROM raw_transactions JOIN ({USERNAMES}) ON user_id = try_cast(account_id AS BIGINT)
WHERE regexp_full_match(account_id, '0[0-9]*')
"""

PADDED_KEY_COUNT = (
    "SELECT count(*) AS padded_keys FROM raw_transactions WHERE account_id LIKE '0%'"
)

FINDINGS_PER_DIAGNOSTIC = " UNION ALL ".join(
    f"SELECT '{name}' AS diagnostic, {agg_expr}::BIGINT AS findings FROM ({query})"
    for name, agg_expr, query in [
        ("duplicate_rows", "count(*)", _DUPLICATE_ROWS),
        ("duplicate_keys", "count(*)", _DUPLICATE_KEYS),
        ("value_frequencies", "count(*)", _VALUE_FREQUENCIES),
        ("case_variants", "count(*)", CASE_VARIANTS),
        ("whitespace_profile", "count(*)", WHITESPACE_PROFILE),
        ("malformed_emails", "count(*)", _MALFORMED_EMAILS),
        ("list_length_histogram", "count(*)", LIST_LENGTH_HISTOGRAM),
        ("special_characters", "count(*)", SPECIAL_CHARACTERS),
        ("redundancy_profile", "count(*)", _REDUNDANCY_PROFILE),
        ("recent_activity", "count(*)", _RECENT_ACTIVITY),
        ("coerced_join", "count(*)", PADDED_KEY_MATCHES),
        ("null_profile", "sum(null_rows)", NULL_PROFILE),
        ("rule_violation_counts", "sum(violations)", RULE_VIOLATION_COUNTS),
        ("orphan_counts", "sum(orphan_rows)", ORPHAN_COUNTS),
        ("padded_key_count", "sum(padded_keys)", PADDED_KEY_COUNT),
    ]
)

CHANGE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table,
        {concat_matching_names(**{name: f"{name} <> {expr}" for name, expr in cleaning_exprs.items()})} AS changed_fields,
        count(*) AS row_count,
        sum({" + ".join(f"coalesce(strlen({name}) - strlen({expr}), 0)" for name, expr in cleaning_exprs.items())})::BIGINT
            AS bytes_removed
    FROM {table} GROUP BY changed_fields"""
    for table, cleaning_exprs in {
        "raw_contacts": CASING_EXPRESSIONS,
        "raw_inventory": TRIMMING,
    }.items()
)

_CUSTOMER_COLUMNS = "first_name last_name email phone address_line1 address_line2 city state zip country created_at"
_PRODUCT_COLUMNS = "name description category subcategory brand unit_price cost"
_ORDER_COLUMNS = """customer_id order_date order_status order_total order_shipping_cost order_tax shipping_carrier
    shipping_tracking shipping_method estimated_delivery actual_delivery"""
ENTITY_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{entity}' AS entity, {entity}_id AS entity_id, '{column}' AS column_name,
        count(DISTINCT [{column}]) AS distinct_values, count(*) AS source_rows
    FROM wide_orders WHERE {entity}_id IS NOT NULL GROUP BY {entity}_id HAVING distinct_values > 1"""
    for entity, columns in {
        "customer": [f"customer_{name}" for name in _CUSTOMER_COLUMNS.split()],
        "product": [f"product_{name}" for name in _PRODUCT_COLUMNS.split()],
        "order": _ORDER_COLUMNS.split(),
    }.items()
    for column in columns
)

_WIDE_COLUMNS = [
    *(f"customer_{name}" for name in _CUSTOMER_COLUMNS.split()),
    *(f"product_{name}" for name in _PRODUCT_COLUMNS.split()),
    *f"{_ORDER_COLUMNS} order_id product_id quantity line_total".split(),
]
DEPENDENCY_STRENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{key}' AS key_column, '{column}' AS column_name, count(*) AS repeated_keys,
        count(*) FILTER (versions = 1) AS consistent_keys, consistent_keys / repeated_keys AS strength
    FROM (
        SELECT count(DISTINCT [{column}]) AS versions FROM wide_orders WHERE {key} IS NOT NULL
        GROUP BY {key} HAVING count(*) > 1
    ) HAVING count(*) > 0"""
    for key in ("customer_id", "order_id", "product_id")
    for column in _WIDE_COLUMNS
    if column != key
)

_KEY_VALUES = " UNION ".join(
    rf"""SELECT '{name}' AS name, try_cast(regexp_extract({name}::VARCHAR, '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS value
    FROM {name.split(".")[0]}"""
    for name in KEY_COLUMNS
)
RANKED_PARENT_KEYS = f"""
WITH keys AS (
    SELECT *, count(value) OVER (PARTITION BY name) AS distinct_values,
        coalesce(MAP {KEY_ALIASES}[split_part(name, '.', 2)], split_part(name, '.', 2)) AS meaning
    FROM ({_KEY_VALUES})
), pairs AS (
    SELECT own.name AS child, other.name AS parent, own.distinct_values AS child_values,
        other.distinct_values AS parent_values, count(*) AS shared_values, count(*) / child_values AS coverage,
        count(*) / parent_values AS reach, any_value(own.meaning = other.meaning) AS names_agree
    FROM keys own JOIN keys other USING (value)
    WHERE own.name IN {FOREIGN_KEY_COLUMNS} AND other.name IN {ENTITY_KEYS} GROUP BY 1, 2, 3, 4
)
SELECT *, coverage * reach * if(names_agree, 2, 1) AS score,
    (row_number() OVER (PARTITION BY child ORDER BY score DESC, parent))::INT AS rank
FROM pairs
"""
