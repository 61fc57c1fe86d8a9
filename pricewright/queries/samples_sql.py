"""The quality gate in plain DuckDB SQL. Tests compare the two."""

_REQUIRED_CELLS = """
SELECT sample_id, delivery_id, column_name, CASE WHEN NOT isnan(cell) THEN cell END AS cell
FROM (SELECT * REPLACE (target::DOUBLE AS target) FROM wine_samples)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (alcohol, malic_acid, ash, magnesium, target))"""

QUALITY_GATE_REPORT = f"""
WITH cells AS ({_REQUIRED_CELLS})
SELECT 'not_empty' AS rule, '*' AS column_name, count(*)::DOUBLE AS observed, count(*) > 0 AS passed
FROM wine_samples
UNION ALL SELECT DISTINCT 'column_exists', column_name, 1, true FROM cells
UNION ALL SELECT 'no_missing', column_name, count(*) - count(cell), count(*) = count(cell)
FROM cells GROUP BY column_name
UNION ALL SELECT 'min_above', 'alcohol', min(cell), coalesce(min(cell) > 10, false)
FROM cells WHERE column_name = 'alcohol'
UNION ALL SELECT 'max_below', 'magnesium', max(cell), coalesce(max(cell) < 200, false)
FROM cells WHERE column_name = 'magnesium'"""

DELIVERY_VERDICTS = f"""
SELECT delivery_id, count(DISTINCT sample_id) AS samples, count(*) - count(cell) AS missing_values,
       min(cell) FILTER (column_name = 'alcohol') AS min_alcohol,
       max(cell) FILTER (column_name = 'magnesium') AS max_magnesium,
       CASE WHEN missing_values > 0 THEN 'missing_values' WHEN min_alcohol <= 10 THEN 'alcohol_low'
            WHEN max_magnesium >= 200 THEN 'magnesium_high' ELSE 'passed' END AS verdict
FROM ({_REQUIRED_CELLS}) GROUP BY delivery_id"""
