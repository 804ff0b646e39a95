"""DuckDB SQL equivalents of the data profiles and quality checks."""

from tillroll.functions.sql import (
    PARSED_SALE_DATE,
    cast_to_declared_type,
    format_columns,
    parse_as,
)
from tillroll.plans.quality.dependencies import ENTITY_BY_KEY, get_dependent_attributes
from tillroll.plans.star.sql import FACTS_BY_SUPPLIER_NAME
from tillroll.schema import DIMENSION_KEYS, SALE_COLUMNS, STAR_SCHEMAS

_UNPIVOTED_VALUES = f"""
(FROM staged_sales UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({format_columns(SALE_COLUMNS)})))
"""

COLUMN_PROFILE = format_columns(
    SALE_COLUMNS,
    """
    SELECT '{}' AS column_name, count(*) AS row_count, count(*) - count({}) AS null_count,
           count(*) FILTER ({} = '') AS empty_count, count(DISTINCT {}) AS distinct_count,
           min(length({}))::INT AS min_length, max(length({}))::INT AS max_length,
           min({}) AS min_value, max({}) AS max_value
    FROM staged_sales
    """,
    " UNION ALL ",
)

LENGTH_HISTOGRAM = f"""
SELECT column_name, length(raw_value)::INT AS value_length, count(raw_value) AS value_count
FROM {_UNPIVOTED_VALUES} GROUP BY column_name, value_length
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value_length DESC NULLS FIRST) <= 10
"""

EXTREME_VALUES = " UNION ALL ".join(
    f"""
    SELECT column_name, '{side}' AS side,
           (row_number() OVER (
               PARTITION BY column_name ORDER BY length(raw_value) {direction}, raw_value))::INT
               AS position,
           raw_value, length(raw_value)::INT AS value_length
    FROM (SELECT DISTINCT column_name, raw_value FROM {_UNPIVOTED_VALUES})
    QUALIFY position <= 10
    """
    for side, direction in (("longest", "DESC NULLS FIRST"), ("shortest", "NULLS LAST"))
)

INFERRED_TYPES = f"""
SELECT source_file, column_name, count(width) AS value_count,
       ['int', 'bigint', 'double', 'string'][max(width)] AS file_type,
       ['int', 'bigint', 'double', 'string']
           [coalesce(max(max(width)) OVER (PARTITION BY column_name), 4)] AS table_type
FROM (
    SELECT *, CASE WHEN {parse_as("raw_value", "int")} IS NOT NULL THEN 1
                   WHEN {parse_as("raw_value", "bigint")} IS NOT NULL THEN 2
                   WHEN regexp_full_match(raw_value, ' *[+-]?[0-9]+([.][0-9]+)? *') THEN 3
                   WHEN raw_value <> '' THEN 4 END AS width
    FROM {_UNPIVOTED_VALUES})
GROUP BY source_file, column_name
"""

_VARIANT_ATTRIBUTES = ("location", "city", "state", "country", "phone", "email")
STORE_VARIANTS = f"""
SELECT store_name, {format_columns(_VARIANT_ATTRIBUTES, "count(DISTINCT store_{}) AS {}_variants")},
       count(*) AS total_rows
FROM staged_sales WHERE store_name IS NOT NULL
GROUP BY store_name HAVING {format_columns(_VARIANT_ATTRIBUTES, "{}_variants > 1", " OR ")}
"""

FOREIGN_KEY_CHECKS = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, count(*) AS fact_rows, count(*) - count({key}) AS null_rows,
           count({key}) FILTER (known IS NULL) AS orphan_rows,
           count(DISTINCT {key}) FILTER (known IS NULL) AS orphan_ids,
           coalesce(sum(revenue) FILTER (known IS NULL), 0)::DOUBLE AS lost_revenue,
           (SELECT count(DISTINCT {key}) FROM {table} ANTI JOIN fact_sales USING ({key}))
               AS unused_ids
    FROM fact_sales LEFT JOIN (SELECT DISTINCT {key} AS known FROM {table}) ON known = {key}
    """ for table, key in DIMENSION_KEYS.items())

PRIMARY_KEY_CHECKS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, key_value, dimension_rows, count({key}) AS fact_rows,
           coalesce(sum(revenue) * (dimension_rows - 1), 0)::DOUBLE AS extra_revenue
    FROM (SELECT {key} AS key_value, count(*) AS dimension_rows FROM {table} GROUP BY ALL)
    LEFT JOIN fact_sales ON {key} = key_value
    WHERE dimension_rows > 1 OR key_value IS NULL
    GROUP BY key_value, dimension_rows
    """ for table, key in DIMENSION_KEYS.items())

RECONCILIATION = f"""
SELECT source_file, source_rows, fact_rows, source_revenue::DOUBLE AS source_revenue,
       fact_revenue::DOUBLE AS fact_revenue, source_quantity, fact_quantity,
       source_rows = fact_rows AND source_revenue = fact_revenue
           AND source_quantity = fact_quantity AS reconciled
FROM (
    SELECT source_file, count(*) AS source_rows,
           coalesce(sum(sale_total_price), 0) AS source_revenue,
           coalesce(sum(sale_quantity), 0)::BIGINT AS source_quantity
    FROM flat_sales GROUP BY ALL)
JOIN (
    SELECT source_file, count(*) AS fact_rows, coalesce(sum(revenue), 0) AS fact_revenue,
           coalesce(sum(quantity), 0)::BIGINT AS fact_quantity
    FROM ({FACTS_BY_SUPPLIER_NAME}) JOIN flat_sales USING (row_id) GROUP BY ALL
) USING (source_file)
"""

PRICE_OUTLIERS = """
SELECT *, quantile_disc(unit_price, 0.5) OVER product AS median_price,
       count(*) OVER product AS product_rows
FROM (
    SELECT row_id, sale_product_id AS product_id,
           ((((sale_total_price * 200)::BIGINT + sale_quantity) // (2::BIGINT * sale_quantity))
            * 0.01)::DECIMAL(10, 2) AS unit_price
    FROM flat_sales
    WHERE sale_product_id IS NOT NULL AND sale_quantity > 0 AND sale_total_price > 0)
WINDOW product AS (PARTITION BY product_id)
QUALIFY unit_price > 3 * median_price OR median_price > 3 * unit_price
"""

STAR_ROW_COUNTS = format_columns(
    STAR_SCHEMAS,
    "SELECT '{}' AS table_name, count(*) AS row_count FROM {}",
    " UNION ALL ",
)

DEPENDENCY_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{key}' AS key_column, '{attribute}' AS attribute, count(*) AS keys,
           count(*) FILTER (variants > 1) AS conflicting_keys,
           coalesce(sum(sales) FILTER (variants > 1), 0)::BIGINT AS conflicting_rows
    FROM (SELECT count(DISTINCT {attribute}) AS variants, count(*) AS sales
          FROM flat_sales WHERE {key} IS NOT NULL GROUP BY {key})
    """ for key in ENTITY_BY_KEY for attribute in get_dependent_attributes(key))

_RELEASED = cast_to_declared_type("product_release_date")
_EXPIRES = cast_to_declared_type("product_expiry_date")
_VALIDITY_CONDITIONS = {
    "sold_before_release": f"{_RELEASED} <= {PARSED_SALE_DATE}",
    "sold_after_expiry": f"{PARSED_SALE_DATE} <= {_EXPIRES}",
    "expires_before_release": f"{_RELEASED} <= {_EXPIRES}",
    "sold_after_loading": f"{PARSED_SALE_DATE} <= loaded_at::DATE",
    "rating_off_the_scale": "product_rating >= 1 AND product_rating <= 5",
    "impossible_age": "customer_age >= 0 AND customer_age <= 120",
    "nothing_sold": "sale_quantity <> 0",
    "amount_and_units_disagree": "sign(sale_total_price) * sign(sale_quantity) >= 0",
    "paid_above_list_price": "abs(sale_total_price) <= abs(product_price * sale_quantity::HUGEINT)",
}
RULE_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{rule}' AS rule, count(sound) AS checked_rows,
           count(*) FILTER (NOT sound) AS failing_rows,
           coalesce(sum(sale_total_price) FILTER (NOT sound), 0)::DOUBLE AS failing_revenue
    FROM (SELECT {condition} AS sound, sale_total_price FROM flat_sales)
    """ for rule, condition in _VALIDITY_CONDITIONS.items())

LOAD_DELAYS = f"""
SELECT load_month, len(delays) AS dated_rows, delays[(dated_rows + 1) // 2] AS median_days,
       delays[(99 * dated_rows + 99) // 100] AS p99_days, delays[-1] AS max_days
FROM (
    SELECT date_trunc('month', loaded_at)::DATE AS load_month,
           list_sort(list((loaded_at::DATE - {PARSED_SALE_DATE})::INT)) AS delays
    FROM flat_sales WHERE {PARSED_SALE_DATE} IS NOT NULL GROUP BY load_month)
"""
