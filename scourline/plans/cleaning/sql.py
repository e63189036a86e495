"""DuckDB SQL reference queries for the expected output of the cleaning jobs."""

from __future__ import annotations

from scourline.plans.sql import (
    EMAIL_PATTERN,
    RUN_TIME,
    parse_date_exact,
    unicode_lower,
    concat_matching_names,
    strip_whitespace,
    unicode_upper,
)

_TRANSACTION_FIELDS = (
    "transaction_id",
    "amount",
    "transaction_date",
    "quantity",
    "is_refund",
    "customer_age",
)
_PAYMENT_DATE_FORMATS = ("%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%B %d, %Y", "%Y%m%d")
_COMMON_DATE_FORMATS = (
    "%Y-%m-%d",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%Y/%m/%d",
    "%d-%m-%Y",
    "%m-%d-%Y",
    "%B %d, %Y",
    "%b %d, %Y",
    "%d %B %Y",
    "%Y%m%d",
    "%d.%m.%Y",
)
_SCHEDULE_DATE_COLUMNS = ("start_date", "end_date", "registration_deadline")
SALE_COLUMNS = "sale_id, product_name, unit_price, quantity, discount_percent, sale_date, customer_age, rating"


def _parse_integer(expr: str, data_type: str) -> str:
    return rf"try_cast(regexp_extract({expr}, '^([+-]?\d+)(\.0+)?$', 1) AS {data_type})"


def _parse_transactions(table: str) -> str:
    return rf"""
    SELECT *, {_parse_integer("transaction_id", "BIGINT")} AS parsed_transaction_id,
        try_cast(regexp_extract(translate(amount, '$,', ''), '^[+-]?\d+(\.\d+)?$') AS DECIMAL(10, 2)) AS parsed_amount,
        coalesce({", ".join(parse_date_exact("transaction_date", fmt) for fmt in _PAYMENT_DATE_FORMATS)})::TIMESTAMP
            AS parsed_transaction_date,
        {_parse_integer("quantity", "INT")} AS parsed_quantity,
        CASE WHEN lower(is_refund) IN ('true', '1', 'yes') THEN true
            WHEN lower(is_refund) IN ('false', '0', 'no') THEN false END AS parsed_is_refund,
        {_parse_integer("customer_age", "INT")} AS parsed_customer_age,
        coalesce(is_refund IS NOT NULL AND (parsed_transaction_id <> 0 OR transaction_id = '0')
            AND (parsed_amount IS NOT NULL AND try_cast(translate(amount, '$,', '') AS DOUBLE) <> 0 OR amount = '0'),
            false) AS accepted
    FROM {table}"""


def _select_typed_fields_if(condition: str) -> str:
    defaults = {
        "transaction_date": RUN_TIME,
        "quantity": "0",
        "is_refund": "false",
        "customer_age": "0",
    }
    return ", ".join(
        f"CASE WHEN {condition} THEN coalesce(parsed_{name}, {defaults.get(name, 'NULL')}) END AS {name}"
        for name in _TRANSACTION_FIELDS
    )


def _title_case(expr: str) -> str:
    capitalized_word = f"replace({unicode_upper('word[1]')}, 'SS', 'Ss') || ({unicode_lower('word')})[length({unicode_lower('word[1]')}) + 1:]"
    return f"array_to_string([{capitalized_word} FOR word IN string_split({expr}, ' ')], ' ')"


def _collapse_to_single_line(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\t\r\n]+', ' ', 'g')"


def _remove_non_printable(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F\x{{FFFD}}]', '', 'g')"


def _repair_text(expr: str) -> str:
    cleaned = _collapse_to_single_line(_remove_non_printable(expr))
    return f"CASE WHEN lower({cleaned}) <> 'null' THEN {cleaned} END"


def _split_list(expr: str) -> str:
    return f"[{strip_whitespace('item')} FOR item IN string_split(nullif({expr}, ''), ',')]"


def _build_select_list(expressions: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in expressions.items())


CASING_EXPRESSIONS = {
    "first_name": _title_case("first_name"),
    "last_name": _title_case("last_name"),
    "email": unicode_lower("email"),
    "company": _title_case("company"),
    "country": unicode_upper("country"),
}
TRIMMING = {
    name: _collapse_to_single_line(strip_whitespace(name))
    for name in ("sku", "product_name", "category", "supplier", "warehouse_location")
}

TYPED_TRANSACTIONS = f"""
SELECT {_select_typed_fields_if("accepted")},
    CASE WHEN NOT accepted THEN 'Failed to parse one or more fields' END AS rejection_reason,
    CASE WHEN NOT accepted THEN {RUN_TIME} END AS rejected_at,
    CASE WHEN NOT accepted THEN json_object({", ".join(f"'{name}', raw.{name}" for name in _TRANSACTION_FIELDS)})::VARCHAR END
        AS original_data
FROM ({_parse_transactions("raw_transactions")}) raw
"""

STRICT_PARSE_FAILURES = f"WITH parsed AS ({_parse_transactions('raw_transactions')}) " + " UNION ALL ".join(
    f"""SELECT transaction_id, '{name}' AS field_name, {name} AS raw_value, accepted AS silently_accepted
    FROM parsed WHERE parsed_{name} IS NULL"""
    for name in _TRANSACTION_FIELDS
)

REPLAYED_DEAD_LETTERS = f"""
WITH trimmed AS (
    SELECT transaction_id AS original_id, amount AS original_amount,
        {", ".join(f"trim({name}, ' ') AS {name}" for name in _TRANSACTION_FIELDS)}
    FROM ({_parse_transactions("raw_transactions")}) WHERE NOT accepted
)
SELECT original_id, original_amount, recovered, {_select_typed_fields_if("recovered")}
FROM (
    SELECT *, is_refund IS NOT NULL AND parsed_transaction_id IS NOT NULL AND parsed_amount IS NOT NULL AS recovered
    FROM ({_parse_transactions("trimmed")})
)
"""

UNIQUE_USERS = f"""
SELECT * FROM raw_users WHERE row_id IN (SELECT min(row_id) FROM raw_users GROUP BY user_id, {unicode_lower("email")})
"""

NORMALIZED_CONTACTS = (
    f"SELECT contact_id, {_build_select_list(CASING_EXPRESSIONS)} FROM raw_contacts"
)

PRINTABLE_CONTACTS = f"""
SELECT contact_id, {_build_select_list({name: _repair_text(name) for name in ("first_name", "last_name", "address", "notes")})}
FROM raw_contacts
"""

CONTACTS_ROUTED_BY_NULLS = f"""
SELECT if(missing_fields = '', 'contacts_complete', 'contacts_incomplete') AS destination,
    contact_id, first_name, last_name, email,
    if(missing_fields = '', coalesce(company, 'unknown'), company) AS company,
    if(missing_fields = '', coalesce(country, 'unknown'), country) AS country, missing_fields
FROM (
    SELECT *, {concat_matching_names(**{name: f"{name} IS NULL" for name in ("contact_id", "first_name", "last_name", "email")})}
        AS missing_fields
    FROM raw_contacts
)
"""

MAILING_LIST = f"""
SELECT cleaned AS email, split_part(cleaned, '@', 2) AS email_domain, count(*) AS source_rows,
    count(DISTINCT spelling) AS spellings, min(contact_id) AS first_contact_id
FROM (SELECT contact_id, email AS spelling, {unicode_lower(strip_whitespace(_remove_non_printable("email")))} AS cleaned FROM raw_contacts)
WHERE regexp_full_match(cleaned, '{EMAIL_PATTERN}') GROUP BY cleaned
"""

NUMBERS_IN_NOTES = """
SELECT contact_id, (position - 1)::INT AS match_index, matched_text, split_part(matched_text, '-', 1) AS reference_kind,
    split_part(matched_text, '-', 2)::INT AS reference_number
FROM (
    SELECT contact_id, unnest(found) AS matched_text, generate_subscripts(found, 1) AS position
    FROM (SELECT contact_id, regexp_extract_all(notes, '(CASE|RMA|INV)-[0-9]{1,9}') AS found FROM raw_contacts)
)
"""

TRIMMED_INVENTORY = f"SELECT {_build_select_list(TRIMMING)} FROM raw_inventory"

VALIDATED_SUBSCRIBERS = f"""
WITH judged AS (
    SELECT *, CASE WHEN coalesce(email, '') = '' THEN 'Email is empty or null'
        WHEN lower(email) IN ('n/a', 'none', 'null', '-', 'test') THEN 'Email is a placeholder value'
        WHEN NOT regexp_full_match(email, '{EMAIL_PATTERN}') THEN 'Email does not match valid format pattern' END AS reason
    FROM raw_subscribers
)
SELECT 'subscribers_valid' AS destination, subscriber_id, name, lower(email) AS email, subscribed_at
FROM judged WHERE reason IS NULL
UNION ALL BY NAME
SELECT 'subscribers_invalid_emails' AS destination, subscriber_id, name, email AS original_email,
    reason AS rejection_reason, {RUN_TIME} AS rejected_at
FROM judged WHERE reason IS NOT NULL
"""

_SALES_ERRORS = concat_matching_names(
    negative_price="unit_price < 0",
    negative_quantity="quantity < 0",
    discount_over_100="discount_percent > 100",
    future_date=f"sale_date > {RUN_TIME}",
    invalid_age="customer_age < 1 OR customer_age > 120",
    invalid_rating="rating < 1 OR rating > 5",
)
GRADED_SALES = f"""
SELECT {SALE_COLUMNS}, {_SALES_ERRORS} AS validation_errors,
    CASE WHEN validation_errors = '' THEN 'none' WHEN len(string_split(validation_errors, ',')) = 1 THEN 'low'
        WHEN len(string_split(validation_errors, ',')) <= 3 THEN 'medium' ELSE 'high' END AS severity,
    CASE severity WHEN 'none' THEN 'sales_validated' WHEN 'high' THEN 'sales_high_priority'
        ELSE 'sales_review_queue' END AS destination
FROM raw_sales
"""

_SALE_JSON_VALUES = {
    name: f"to_json({name})" if name in ("product_name", "sale_date") else name
    for name in SALE_COLUMNS.split(", ")
}
_SALE_JSON_MEMBERS = ", ".join(
    f"""'"{key}":' || ifnull({value}::TEXT, 'null')"""
    for key, value in _SALE_JSON_VALUES.items()
)
VALIDATED_SALES = f"""
SELECT destination, {SALE_COLUMNS}, validation_errors, severity,
    CASE WHEN severity <> 'none' THEN {RUN_TIME} END AS rejected_at,
    CASE WHEN severity <> 'none' THEN '{{' || concat_ws(',', {_SALE_JSON_MEMBERS}) || '}}' END AS original_data
FROM ({GRADED_SALES})
"""

SALES_QUALITY_METRICS = f"""
SELECT validation_errors, destination, severity, count(*) AS sale_count,
    coalesce(sum(unit_price::DECIMAL(28, 2) * quantity), 0)::DECIMAL(38, 2) AS gross_amount,
    max(sale_date) AS latest_sale_date
FROM ({GRADED_SALES}) GROUP BY ALL
"""

NORMALIZED_ARTICLES = f"""
SELECT 'articles' AS target_table, article_id, title, author FROM raw_articles
UNION ALL BY NAME
SELECT 'article_tags' AS target_table, article_id, unnest(list_distinct({_split_list("tags")})) AS tag FROM raw_articles
UNION ALL BY NAME
SELECT 'article_categories' AS target_table, article_id, unnest(list_distinct({_split_list("categories")})) AS category
FROM raw_articles
UNION ALL BY NAME
SELECT 'article_relations' AS target_table, article_id, unnest(list_distinct([
    try_cast(id AS BIGINT) FOR id IN {_split_list("related_ids")}
    IF regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) > 0
])) AS related_article_id
FROM raw_articles
"""

_TITLE_WITHOUT_MARKUP = """
regexp_replace(title, '</?[A-Za-z][^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
    .replace('&#39;', chr(39)).replace('&amp;', '&')"""
STANDARDIZED_TITLES = rf"""
SELECT article_id, {strip_whitespace(_TITLE_WITHOUT_MARKUP)}.regexp_replace('^DRAFT: ', '').regexp_replace(' \(copy\)$', '')
        AS clean_title,
    lower(trim(regexp_replace(replace(clean_title, '&', 'and'), '[^A-Za-z0-9]+', '-', 'g'), '-')) AS slug,
    clean_title[1:40] AS teaser
FROM raw_articles
"""

_DATE_CANDIDATES = {
    f"{name}_readings": f"[day FOR day IN [{', '.join(parse_date_exact(name, fmt) for fmt in _COMMON_DATE_FORMATS)}] IF day NOTNULL]"
    for name in _SCHEDULE_DATE_COLUMNS
}
NORMALIZED_DATES = f"""
SELECT event_id, event_name, {_build_select_list({name: f"{name}_readings[1]" for name in _SCHEDULE_DATE_COLUMNS})},
    {concat_matching_names(**{name: f"list_unique({name}_readings) > 1" for name in _SCHEDULE_DATE_COLUMNS})} AS ambiguous_fields,
    {concat_matching_names(**{name: f"raw.{name} NOTNULL AND {name}_readings = []" for name in _SCHEDULE_DATE_COLUMNS})}
        AS unparsed_fields
FROM (SELECT *, {_build_select_list(_DATE_CANDIDATES)} FROM raw_schedules) raw
"""


def _select_first_per_key(table: str, key: str, columns: str) -> str:
    output_columns = ", ".join(column.split()[-1] for column in columns.split(","))
    return f"""
    SELECT '{table}' AS target_table, {key}, {output_columns} FROM (SELECT id, {key}, {columns} FROM wide_orders)
    WHERE {key} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY id, {output_columns}) = 1"""


_CUSTOMER_COLUMNS = """customer_first_name AS first_name, customer_last_name AS last_name, customer_email AS email,
    customer_phone AS phone, customer_address_line1 AS address_line1, customer_address_line2 AS address_line2,
    customer_city AS city, customer_state AS state, customer_zip AS zip, customer_country AS country,
    customer_created_at AS created_at"""
_PRODUCT_COLUMNS = """product_name AS name, product_description AS description, product_category AS category,
    product_subcategory AS subcategory, product_brand AS brand, product_unit_price AS unit_price,
    product_cost AS cost"""
_ORDER_COLUMNS = """customer_id, order_date, order_status AS status, order_total AS total,
    order_shipping_cost AS shipping_cost, order_tax AS tax, shipping_carrier, shipping_tracking, shipping_method,
    estimated_delivery, actual_delivery"""
NORMALIZED_ORDERS = f"""
{_select_first_per_key("customers_normalized", "customer_id", _CUSTOMER_COLUMNS)}
UNION ALL BY NAME {_select_first_per_key("products_normalized", "product_id", _PRODUCT_COLUMNS)}
UNION ALL BY NAME {_select_first_per_key("orders_normalized", "order_id", _ORDER_COLUMNS)}
UNION ALL BY NAME
SELECT 'order_line_items' AS target_table, order_id, product_id, quantity, line_total, product_unit_price AS unit_price
FROM wide_orders
"""

RECONCILED_COUNTS = f"""
WITH stored(target_table) AS (
    SELECT if(rejected_at IS NULL, 'transactions_typed', 'transactions_parse_failures') FROM ({TYPED_TRANSACTIONS})
    UNION ALL SELECT 'users_unique' FROM ({UNIQUE_USERS})
    UNION ALL SELECT 'contacts_normalized' FROM raw_contacts
    UNION ALL SELECT 'inventory_trimmed' FROM raw_inventory
    UNION ALL SELECT destination FROM ({VALIDATED_SUBSCRIBERS})
    UNION ALL SELECT destination FROM ({GRADED_SALES})
    UNION ALL SELECT target_table FROM ({NORMALIZED_ARTICLES})
    UNION ALL SELECT target_table FROM ({NORMALIZED_ORDERS})
), jobs(source_table, source_rows, clean, rejected) AS (
    SELECT 'raw_transactions', count(*), ['transactions_typed'], ['transactions_parse_failures'] FROM raw_transactions
    UNION ALL SELECT 'raw_users', count(*), ['users_unique'], [] FROM raw_users
    UNION ALL SELECT 'raw_contacts', count(*), ['contacts_normalized'], [] FROM raw_contacts
    UNION ALL SELECT 'raw_inventory', count(*), ['inventory_trimmed'], [] FROM raw_inventory
    UNION ALL SELECT 'raw_subscribers', count(*), ['subscribers_valid'], ['subscribers_invalid_emails']
        FROM raw_subscribers
    UNION ALL SELECT 'raw_sales', count(*), ['sales_validated'], ['sales_review_queue', 'sales_high_priority']
        FROM raw_sales
    UNION ALL SELECT 'raw_articles', count(*), ['articles', 'article_tags', 'article_categories', 'article_relations'],
        [] FROM raw_articles
    UNION ALL SELECT 'wide_orders', count(*),
        ['customers_normalized', 'products_normalized', 'orders_normalized', 'order_line_items'], [] FROM wide_orders
)
SELECT target_table, if(list_contains(rejected, target_table), 'rejected', 'clean') AS zone, source_table, source_rows,
    coalesce(target_rows, 0) AS target_rows
FROM (SELECT *, unnest(clean || rejected) AS target_table FROM jobs)
LEFT JOIN (SELECT target_table, count(*) AS target_rows FROM stored GROUP BY ALL) USING (target_table)
"""


def _select_text_bytes(target_table_expr: str, columns: str, subquery: str) -> str:
    return f"SELECT {target_table_expr} AS target_table, strlen(concat({', '.join(columns.split())})) AS size FROM ({subquery})"


_ORDER_TEXT_COLUMNS = """first_name last_name email phone address_line1 address_line2 city state zip country name description
    category subcategory brand status shipping_carrier shipping_tracking shipping_method"""
RECONCILED_COUNTS_AND_TEXT = f"""
WITH sizes AS (
    {_select_text_bytes("'users_unique'", "username email phone", UNIQUE_USERS)}
    UNION ALL {_select_text_bytes("'contacts_normalized'", " ".join(CASING_EXPRESSIONS), NORMALIZED_CONTACTS)}
    UNION ALL {_select_text_bytes("'inventory_trimmed'", " ".join(TRIMMING), TRIMMED_INVENTORY)}
    UNION ALL {_select_text_bytes("destination", "name email original_email", VALIDATED_SUBSCRIBERS)}
    UNION ALL {_select_text_bytes("destination", "product_name", GRADED_SALES)} WHERE severity = 'none'
    UNION ALL {_select_text_bytes("target_table", "title author tag category", NORMALIZED_ARTICLES)}
    UNION ALL {_select_text_bytes("target_table", _ORDER_TEXT_COLUMNS, NORMALIZED_ORDERS)}
)
SELECT counts.*, coalesce(sum(size), 0)::BIGINT AS text_bytes
FROM ({RECONCILED_COUNTS}) counts LEFT JOIN sizes USING (target_table) GROUP BY ALL
"""

_DEAD_LETTERS = f"""
SELECT 'transactions_parse_failures' AS target_table, rejected_at, original_data ->> 'transaction_id' AS source_id,
    rejection_reason AS reason, NULL AS severity
FROM ({TYPED_TRANSACTIONS})
UNION ALL SELECT destination, rejected_at, subscriber_id::VARCHAR, rejection_reason, NULL FROM ({VALIDATED_SUBSCRIBERS})
UNION ALL SELECT destination, rejected_at, sale_id::VARCHAR, validation_errors, severity FROM ({VALIDATED_SALES})
"""
TWO_DAY_DEAD_LETTERS = f"""
SELECT * FROM ({_DEAD_LETTERS} UNION ALL {_DEAD_LETTERS.replace(RUN_TIME, f"({RUN_TIME} + INTERVAL 1 DAY)")})
WHERE rejected_at IS NOT NULL
"""
