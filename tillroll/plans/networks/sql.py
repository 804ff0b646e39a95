"""DuckDB reference SQL for the network jobs, using brute force over all pairs and paths."""

from tillroll.functions.sql import DATED_FACTS, normalize_text

_BASKETS_CTE = f"""
contents AS (
    SELECT DISTINCT
        dense_rank() OVER (ORDER BY customer_id, store_id, full_date) AS basket, product_id
    FROM {DATED_FACTS}
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL)
"""

_COMPONENT_ROOTS_CTE = """
links AS (
    SELECT DISTINCT a.node, b.node AS other FROM holders a JOIN holders b USING (token)),
reach(node, other) AS (
    SELECT node, node FROM holders
    UNION SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other),
roots AS (SELECT node, min(other) AS root FROM reach GROUP BY node)
"""

PRODUCT_COOCCURRENCES = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT
           AS position,
       b.product_id AS partner_id, count(*) AS basket_count, count(*) / a.baskets AS confidence,
       confidence * (SELECT count(DISTINCT basket) FROM contents) / b.baskets AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id, b.baskets HAVING count(*) >= 2
QUALIFY position <= 5
"""

FREQUENT_ITEMSETS = f"""
WITH RECURSIVE {_BASKETS_CTE},
subsets(basket, ids, baskets) AS (
    SELECT basket, [product_id], count(*) OVER (PARTITION BY product_id) FROM contents
    UNION ALL
    SELECT basket, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id)
    FROM subsets JOIN contents USING (basket)
    WHERE baskets >= 5 AND product_id > ids[-1])
SELECT DISTINCT
    array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, baskets AS basket_count
FROM subsets WHERE len(ids) > 1 AND baskets >= 5
"""

CUSTOMER_GROUPS = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT sale_customer_id AS node, {normalize_text("customer_email")} AS token
    FROM flat_sales WHERE sale_customer_id IS NOT NULL),
{_COMPONENT_ROOTS_CTE}
SELECT node AS customer_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size,
       coalesce(sum(sum(sale_total_price)) OVER (PARTITION BY root), 0)::DOUBLE AS group_spent
FROM roots JOIN flat_sales ON sale_customer_id = node
GROUP BY node, root
"""

SUPPLIER_FIRMS = f"""
WITH RECURSIVE holders AS (
    SELECT supplier_id AS node,
           unnest(['p' || nullif(regexp_replace(supplier_phone, '[^0-9]', '', 'g'), ''),
                   'e' || {normalize_text("supplier_email")}]) AS token
    FROM dim_supplier),
{_COMPONENT_ROOTS_CTE}
SELECT node AS supplier_id, root AS firm_id, supplier_name AS firm_name,
       count(*) OVER (PARTITION BY root) AS firm_size,
       coalesce(sum(sum(revenue)) OVER (PARTITION BY root), 0)::DOUBLE AS firm_revenue
FROM roots
JOIN dim_supplier ON dim_supplier.supplier_id = root
LEFT JOIN fact_sales ON fact_sales.supplier_id = node
GROUP BY node, root, supplier_name
"""

# DuckDB's levenshtein operates on bytes, so check for a single edit at each character instead.
SIMILAR_STORES = f"""
WITH stores AS (SELECT *, {normalize_text("store_name")} AS text FROM dim_store)
SELECT a.store_id, b.store_id AS other_store_id, a.store_name, b.store_name AS other_store_name,
       (a.text <> b.text)::INT AS edit_distance
FROM stores a JOIN stores b USING (store_city, store_country)
WHERE a.store_id < b.store_id AND list_bool_or([
    left(a.text, n) = left(b.text, n) AND (
        substr(a.text, n + 2) IN (substr(b.text, n + 2), substr(b.text, n + 1))
        OR substr(a.text, n + 1) = substr(b.text, n + 2))
    FOR n IN range(length(a.text) + 1)])
"""

NETWORK_SCORES = """
WITH RECURSIVE links AS (
    SELECT DISTINCT supplier_id, store_id FROM fact_sales
    WHERE supplier_id IS NOT NULL AND store_id IS NOT NULL),
ends AS (
    SELECT 'supplier' AS node_type, supplier_id AS node_id, 'store' AS to_type, store_id AS to_id
    FROM links
    UNION ALL SELECT 'store', store_id, 'supplier', supplier_id FROM links),
scores(step, nodes, node_type, node_id, degree, score) AS (
    SELECT 0, count(*) OVER (), node_type, node_id, count(*), 1 / count(*) OVER ()
    FROM ends GROUP BY node_type, node_id
    UNION ALL
    SELECT step + 1, nodes, to_type, to_id, count(*), 0.15 / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN ends USING (node_type, node_id)
    WHERE step < 20 GROUP BY step, nodes, to_type, to_id)
SELECT node_type, node_id, degree, score FROM scores WHERE step = 20
"""
