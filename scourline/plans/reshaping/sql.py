"""DuckDB reference queries for the expected output of the reshaping jobs."""

GROUPED_ORDER_LINES = """
SELECT order_id,
    list({'id': id, 'product_id': product_id, 'quantity': quantity, 'line_total': line_total}
        ORDER BY id, product_id, quantity, line_total) AS order_lines,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DECIMAL(20, 2) AS total_value
FROM wide_orders WHERE order_id IS NOT NULL GROUP BY order_id
"""

PAGED_CONTACT_SALES = """
SELECT customer_id AS contact_id, (position // 1000)::INT AS page_number, total_matches,
    list({'sale_date': sale_date, 'sale_id': sale_id, 'quantity': quantity} ORDER BY position) AS matches
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date, sale_id, quantity) - 1 AS position,
        count(*) OVER (PARTITION BY customer_id) AS total_matches
    FROM raw_sales SEMI JOIN raw_contacts ON customer_id = contact_id
) GROUP BY ALL
UNION ALL
SELECT DISTINCT contact_id, 0, 0, [] FROM raw_contacts ANTI JOIN raw_sales ON customer_id = contact_id
WHERE contact_id IS NOT NULL
"""

PACKED_PART_KEYS = """
SELECT o_orderkey, coalesce(string_agg(l_partkey::VARCHAR, ',' ORDER BY l_partkey), '') AS part_keys,
    count(l_partkey) AS item_count
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY o_orderkey
"""

ALL_PEOPLE = """
SELECT 'raw_users' AS origin, user_id AS person_id, email, username, NULL AS first_name, NULL AS last_name,
    NULL AS name, created_at FROM raw_users
UNION ALL SELECT 'raw_contacts', contact_id, email, NULL, first_name, last_name, NULL, created_at FROM raw_contacts
UNION ALL SELECT 'raw_subscribers', subscriber_id, email, NULL, NULL, NULL, name, subscribed_at FROM raw_subscribers
"""

WIDE_ORDER_LINES = """
SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_partkey AS product_id, l_quantity AS quantity,
    l_extendedprice AS line_total, o_orderdate AS order_date, o_orderstatus AS order_status,
    o_totalprice AS order_total, o_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS customer_segment,
    n_name AS customer_country, p_name AS product_name, p_brand AS product_brand, p_type AS product_category,
    p_retailprice AS product_unit_price
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN part ON p_partkey = l_partkey
"""

BATCHED_AUDIT_ENTRIES = """
SELECT log_id, user_id, position // 100 AS batch_number, (position % 100)::INT AS batch_index,
    (count(*) OVER (PARTITION BY user_id, position // 100))::INT AS batch_size,
    first_value(action_type) OVER batch AS first_action, lag(action_type) OVER batch AS previous_action,
    (position % 3)::INT AS output_slot
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, log_id) - 1 AS position FROM audit_log)
WINDOW batch AS (PARTITION BY user_id, position // 100 ORDER BY position)
"""

AUDIT_ENTRIES_FOR_REVIEW = """
SELECT log_id, action_type, if(timed_out, 'failure', status) AS status,
    CASE WHEN review IS NOT NULL THEN ip_address END AS ip_address, timed_out, review
FROM (
    SELECT *, status IS NOT DISTINCT FROM 'timeout' AS timed_out, CASE WHEN status IN ('timeout', 'failure')
        THEN 'failed' WHEN action_type IN ('DELETE', 'EXPORT') THEN 'sensitive' END AS review
    FROM audit_log
)
"""
