-- export_gold_csv: DuckDB statement body over the silver and gold expressions.
SELECT table_name, row_count AS rows_written FROM (
SELECT 'client_summary' AS table_name, (SELECT count(*) FROM client_summary)::BIGINT AS row_count
UNION ALL SELECT 'product_analytics', (SELECT count(*) FROM product_analytics)::BIGINT
UNION ALL SELECT 'monthly_sales', (SELECT count(*) FROM monthly_sales)::BIGINT
UNION ALL SELECT 'country_analytics', (SELECT count(*) FROM country_analytics)::BIGINT
)
