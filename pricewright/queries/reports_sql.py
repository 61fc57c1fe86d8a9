"""DuckDB reference SQL for price report parity tests."""

from pricewright.queries.bars_sql import indicators_sql

_QUOTES = """
SELECT * FROM city_prices
WHERE product_code IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL
QUALIFY average_price IS NOT NULL AND row_number() OVER (
    PARTITION BY product_code, city_name, capture_date ORDER BY created_at DESC, id DESC) = 1"""

COMMODITY_PRICE_INDICATORS = f"""
SELECT product_code, city_name, capture_date, average_price, sma_10, sma_30, rsi, target
FROM ({indicators_sql(_QUOTES, "product_code, city_name", "capture_date", "average_price")})"""

LATEST_WHOLESALE_PRICES = """
SELECT product_name, city_name, report_date, price, variation, source_file,
       count(*) OVER (PARTITION BY product_name, city_name) AS quoted_days,
       (max(report_date) OVER (PARTITION BY city_name) - report_date)::INT AS days_stale
FROM wholesale_prices
QUALIFY row_number() OVER (PARTITION BY product_name, city_name ORDER BY report_date DESC) = 1"""

REPORTED_VARIATION_CHECK = """
WITH first_loads AS (
    SELECT * FROM wholesale_prices
    QUALIFY id = min(id) OVER (PARTITION BY product_name, city_name, report_date)
), paired AS (
    SELECT product_name, city_name, report_date, price,
           CASE WHEN NOT isnan(variation) THEN variation END AS variation,
           lag(report_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
    FROM first_loads WINDOW w AS (PARTITION BY product_name, city_name ORDER BY report_date)
)
SELECT *, (price - previous_price)::DOUBLE / nullif(previous_price, 0) AS implied_variation,
       CASE WHEN report_date - previous_date = 1
              OR (report_date - previous_date = 3 AND dayname(report_date) = 'Monday')
            THEN abs(variation - implied_variation) > 0.0101 END AS mismatch
FROM paired WHERE previous_date IS NOT NULL"""

PRICE_SOURCE_RECONCILIATION = """
WITH service AS (
    SELECT product_name, city_name, capture_date AS price_date, average_price AS service_price
    FROM city_prices
    WHERE COLUMNS('product_name|city_name|capture_date|average_price') IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_name, city_name, capture_date ORDER BY created_at DESC, id DESC) = 1
), bulletin AS (
    SELECT product_name, city_name, report_date AS price_date, price AS bulletin_price
    FROM wholesale_prices
)
SELECT *, service_price - bulletin_price AS difference,
       CASE WHEN bulletin_price IS NULL THEN 'service_only'
            WHEN service_price IS NULL THEN 'bulletin_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS finding
FROM service FULL JOIN bulletin USING (product_name, city_name, price_date)"""

LEDGER_RECONCILIATION = """
WITH stored AS (SELECT source_file AS file_name, count(*) AS n FROM wholesale_prices GROUP BY ALL)
SELECT file_name, status, row_count AS logged_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN id IS NULL THEN 'unlogged'
            WHEN status = 'processing' THEN 'interrupted'
            WHEN stored_rows <> coalesce(row_count, 0) THEN 'count_mismatch'
            ELSE 'consistent' END AS finding
FROM file_ledger FULL JOIN stored USING (file_name)"""
