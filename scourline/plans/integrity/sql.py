"""DuckDB reference queries for the expected output of the integrity jobs."""

from __future__ import annotations

from scourline.plans.cleaning.sql import (
    NORMALIZED_ARTICLES,
    NORMALIZED_CONTACTS,
    NORMALIZED_ORDERS,
    SALE_COLUMNS,
    TRIMMED_INVENTORY,
    TYPED_TRANSACTIONS,
    VALIDATED_SUBSCRIBERS,
)
from scourline.plans.messages.sql import integer_at, select_topic_messages, string_at
from scourline.plans.sql import RUN_TIME, concat_matching_names

CANONICAL_ACCOUNT_KEYS = r"""
SELECT *, CASE WHEN account_id IS NULL THEN 'unparseable'
    WHEN account_id IN (SELECT user_id FROM raw_users) THEN 'matched' ELSE 'unmatched' END AS outcome
FROM (
    SELECT transaction_id, account_id AS original_account_id,
        try_cast(regexp_extract(account_id, '^ *([+-]?\d+) *$', 1) AS BIGINT) AS account_id
    FROM raw_transactions
)
"""

REPAIRED_SALES = """
SELECT if(customer_id IS NULL, 'sales_orphaned', 'sales_repaired') AS target_table, sale_id, customer_id,
    CASE WHEN NOT product_cleared THEN product_id END AS product_id, product_cleared
FROM (
    SELECT *, customer_id IS NOT NULL AND product_id IS NOT NULL
        AND (product_id IN (SELECT product_id FROM wide_orders)) IS NOT TRUE AS product_cleared
    FROM raw_sales
)
UNION ALL BY NAME
SELECT DISTINCT 'placeholder_customers' AS target_table, customer_id
FROM raw_sales ANTI JOIN raw_contacts ON customer_id = contact_id WHERE customer_id IS NOT NULL
"""

_SALES_VIOLATIONS = concat_matching_names(
    not_null="sale_id IS NULL OR product_name IS NULL OR unit_price IS NULL OR quantity IS NULL OR sale_date IS NULL",
    name_length="length(product_name) > 200",
    price_check="unit_price < 0",
    quantity_check="quantity <= 0",
    discount_check="discount_percent < 0 OR discount_percent > 100",
    date_check=f"sale_date > {RUN_TIME}",
    age_check="customer_age < 1 OR customer_age > 120",
    rating_check="rating < 1 OR rating > 5",
    primary_key="count(sale_id) OVER (PARTITION BY sale_id) > 1",
)
SALES_CONSTRAINT_VIOLATIONS = f"""
SELECT *, violations = '' AS accepted FROM (SELECT {SALE_COLUMNS}, {_SALES_VIOLATIONS} AS violations FROM raw_sales)
"""

ORDER_CONSTRAINT_OUTCOMES = f"""
WITH normalized AS ({NORMALIZED_ORDERS}),
judged_customers AS (
    SELECT *, if(first_name IS NULL OR last_name IS NULL OR email IS NULL, 'not_null', 'accepted') AS outcome
    FROM normalized WHERE target_table = 'customers_normalized'
), judged_products AS (
    SELECT *, if(name IS NULL, 'not_null', 'accepted') AS outcome
    FROM normalized WHERE target_table = 'products_normalized'
), judged_orders AS (
    SELECT *, CASE WHEN customer_id IS NULL OR order_date IS NULL THEN 'not_null'
        WHEN customer_id NOT IN (SELECT customer_id FROM judged_customers WHERE outcome = 'accepted')
            THEN 'missing_customer'
        ELSE 'accepted' END AS outcome
    FROM normalized WHERE target_table = 'orders_normalized'
), judged_items AS (
    SELECT *, CASE WHEN order_id IS NULL OR product_id IS NULL OR quantity IS NULL THEN 'not_null'
        WHEN order_id NOT IN (SELECT order_id FROM judged_orders WHERE outcome = 'accepted') THEN 'missing_order'
        WHEN product_id NOT IN (SELECT product_id FROM judged_products WHERE outcome = 'accepted')
            THEN 'missing_product'
        ELSE 'accepted' END AS outcome
    FROM normalized WHERE target_table = 'order_line_items'
)
SELECT target_table, customer_id, product_id, order_id, outcome
FROM (FROM judged_customers UNION ALL FROM judged_products UNION ALL FROM judged_orders UNION ALL FROM judged_items)
"""

MERGED_CUSTOMERS = f"""
WITH target AS (
    SELECT customer_id, concat_ws(' ', customer_first_name, customer_last_name) AS name, customer_email AS email,
        NULL::TIMESTAMP AS updated_at
    FROM wide_orders WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY id, customer_first_name, customer_last_name, customer_email) = 1
), changes AS (
    SELECT {integer_at("customer_id")} AS customer_id, {string_at("name")} AS name, {string_at("email")} AS email,
        received_at AS updated_at
    FROM {select_topic_messages("customers")} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT unnest(['update', 'ignore']) AS on_conflict, *, 'inserted' AS outcome
FROM changes ANTI JOIN target USING (customer_id)
UNION ALL SELECT unnest(['update', 'ignore']), *, 'untouched' FROM target ANTI JOIN changes USING (customer_id)
UNION ALL SELECT 'update', *, 'updated' FROM changes SEMI JOIN target USING (customer_id)
UNION ALL SELECT 'ignore', *, 'ignored' FROM target SEMI JOIN changes USING (customer_id)
"""

_CUSTOMER_ATTRIBUTES = [
    f"customer_{name}"
    for name in "first_name last_name email phone address_line1 address_line2 city state zip country".split()
]
CUSTOMER_CHANGE_LOG = f"""
WITH latest AS (
    SELECT *, order_date >= TIMESTAMP '2025-01-01' AS is_new FROM wide_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, is_new ORDER BY id DESC NULLS LAST, {", ".join(_CUSTOMER_ATTRIBUTES)}) = 1
), fields AS (
    SELECT customer_id, is_new, unnest({_CUSTOMER_ATTRIBUTES}) AS field_name, unnest([{", ".join(_CUSTOMER_ATTRIBUTES)}]) AS value FROM latest
)
SELECT customer_id, field_name,
    CASE WHEN earlier.is_new IS NULL THEN 'create' WHEN later.is_new IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    earlier.value AS old_value, later.value AS new_value
FROM (FROM fields WHERE NOT is_new) earlier FULL JOIN (FROM fields WHERE is_new) later USING (customer_id, field_name)
WHERE change_type <> 'update' OR old_value IS DISTINCT FROM new_value
"""

ARTICLE_CONSTRAINT_OUTCOMES = f"""
WITH checked AS (
    SELECT *, CASE WHEN article_id IS NULL OR target_table = 'articles' AND (title IS NULL OR author IS NULL)
            THEN 'not_null'
        WHEN length(title) > 300 OR length(author) > 200 OR length(tag) > 50 OR length(category) > 100
            THEN 'too_long' END AS refusal
    FROM ({NORMALIZED_ARTICLES})
)
SELECT * EXCLUDE refusal, CASE WHEN refusal IS NOT NULL THEN refusal
    WHEN article_id NOT IN (SELECT article_id FROM checked WHERE target_table = 'articles' AND refusal IS NULL)
        THEN 'missing_article'
    WHEN row_number() OVER (
        PARTITION BY target_table, refusal, article_id, tag, category, related_article_id ORDER BY title, author) > 1
        THEN 'duplicate_key'
    ELSE 'accepted' END AS outcome
FROM checked
"""

_EXTRACT_COLUMNS = """transaction_id, amount, transaction_date, quantity, is_refund, customer_age, contact_id,
    subscriber_id, first_name, last_name, name, email, company, country, subscribed_at, sku, product_name, category,
    supplier, warehouse_location"""
EXTRACT_CONSTRAINT_OUTCOMES = f"""
WITH cleaned AS (
    SELECT 'transactions_typed' AS target_table, *, false AS incomplete
    FROM ({TYPED_TRANSACTIONS}) WHERE rejected_at IS NULL
    UNION ALL BY NAME
    SELECT 'contacts_normalized' AS target_table, *,
        contact_id || first_name || last_name || email IS NULL AS incomplete
    FROM ({NORMALIZED_CONTACTS})
    UNION ALL BY NAME
    SELECT 'inventory_trimmed' AS target_table, *, sku || product_name || category IS NULL AS incomplete
    FROM ({TRIMMED_INVENTORY})
    UNION ALL BY NAME
    SELECT destination AS target_table, *, subscriber_id || name || subscribed_at IS NULL AS incomplete
    FROM ({VALIDATED_SUBSCRIBERS}) WHERE rejected_at IS NULL
), checked AS (
    SELECT *, CASE WHEN incomplete THEN 'not_null'
        WHEN length(warehouse_location) > 50 OR length(email) > 255
            OR list_max([length(x) FOR x IN [first_name, last_name, country, sku, category]]) > 100
            OR list_max([length(x) FOR x IN [company, product_name, supplier, name]]) > 200
        THEN 'too_long' END AS refusal
    FROM cleaned
)
SELECT target_table, {_EXTRACT_COLUMNS}, coalesce(refusal, if(row_number() OVER (
    PARTITION BY refusal, transaction_id, contact_id, sku, subscriber_id ORDER BY {_EXTRACT_COLUMNS}) > 1,
    'duplicate_key', 'accepted')) AS outcome
FROM checked
"""
