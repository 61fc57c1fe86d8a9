"""DuckDB reference SQL for staged price batch parity tests."""

_KEY = "product_code, city_name, capture_date"
_HAS_KEY = (
    "(product_code IS NOT NULL AND city_name IS NOT NULL AND capture_date IS NOT NULL)"
)

# Cast via VARCHAR to round the price's decimal representation rather than its binary value.
_CHECKED_RECORDS = f"""
SELECT *, try_cast(average_price::VARCHAR AS DECIMAL(10, 2)) AS rounded,
       coalesce(length(product_name) > 255 OR length(city_name) > 255
                OR (NOT isnan(average_price) AND abs(average_price) >= 99999999.995),
                false) AS unfit,
       {_HAS_KEY} AND record_id < max(record_id) OVER (PARTITION BY {_KEY}, unfit) AS superseded
FROM staged_prices"""

PRICE_UPSERT_PREVIEW = f"""
WITH holders AS (
    SELECT {_KEY}, id, product_name AS stored_name, average_price AS stored_price FROM city_prices
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY id DESC) = 1
)
SELECT record_id,
       CASE WHEN unfit THEN 'unfit' WHEN NOT {_HAS_KEY} THEN 'insert_null_key'
            WHEN superseded THEN 'superseded' WHEN id IS NULL THEN 'insert'
            WHEN stored_name IS NOT DISTINCT FROM product_name
             AND stored_price IS NOT DISTINCT FROM rounded THEN 'unchanged'
            ELSE 'update' END AS action,
       CASE WHEN action IN ('unchanged', 'update') THEN id END AS stored_id,
       CASE WHEN action IN ('unchanged', 'update') THEN stored_price END AS old_price,
       CASE WHEN NOT unfit THEN rounded END AS new_price
FROM ({_CHECKED_RECORDS}) LEFT JOIN holders USING ({_KEY})"""

# The price table after the merge. Newly inserted rows have a null id.
MERGED_PRICES = f"""
WITH winners AS (SELECT * FROM ({_CHECKED_RECORDS}) WHERE NOT unfit AND NOT superseded)
SELECT id, product_code,
       if(record_id IS NULL, stored.product_name, winners.product_name) AS product_name,
       city_name, capture_date,
       if(record_id IS NULL, stored.average_price, rounded) AS average_price,
       if(record_id IS NULL, created_at, TIMESTAMPTZ '2025-07-01 15:00:00+00') AS created_at
FROM city_prices stored FULL JOIN winners USING ({_KEY})"""

MERGED_PRICES_BY_DAY = f"""
SELECT capture_date, count(*) AS row_count, count(*) AS distinct_ids,
       count(average_price) AS priced_rows, sum(average_price)::DECIMAL(20, 2) AS price_sum,
       count(*) FILTER (created_at = TIMESTAMPTZ '2025-07-01 15:00:00+00') AS written_rows
FROM ({MERGED_PRICES}) GROUP BY ALL"""

NULL_KEY_REPEATS = f"""
SELECT id, created_at, first_value(id) OVER (
    PARTITION BY {_KEY}, product_name, average_price ORDER BY created_at DESC, id DESC) AS kept_id
FROM city_prices WHERE NOT {_HAS_KEY} QUALIFY id <> kept_id"""

PRICES_AFTER_JSON = """
SELECT * REPLACE (CASE WHEN isfinite(average_price) THEN average_price END AS average_price)
FROM staged_prices"""
