-- publish_gold_tables: DuckDB statement body over the silver and gold expressions.
SELECT collection, row_count AS documents_inserted, NULL::VARCHAR AS error FROM (
SELECT 'clients_summary' AS collection, (SELECT count(*) FROM client_summary)::BIGINT AS row_count
UNION ALL SELECT 'products_analytics', (SELECT count(*) FROM product_analytics)::BIGINT
UNION ALL SELECT 'monthly_sales', (SELECT count(*) FROM monthly_sales)::BIGINT
UNION ALL SELECT 'country_analytics', (SELECT count(*) FROM country_analytics)::BIGINT
)
