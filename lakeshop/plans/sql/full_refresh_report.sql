-- full_refresh_report: DuckDB statement body over the silver and gold expressions.
SELECT 'silver_clients' AS table_name, (SELECT count(*) FROM raw_clients)::BIGINT AS rows_in,
       (SELECT count(*) FROM silver_clients)::BIGINT AS rows_out,
       ((SELECT count(*) FROM raw_clients) - (SELECT count(*) FROM silver_clients))::BIGINT AS duplicates_removed,
       0::BIGINT AS bad_amounts, 0::BIGINT AS orphans_removed, 'SUCCESS' AS status
UNION ALL
SELECT 'silver_purchases', (SELECT count(*) FROM raw_achats)::BIGINT, (SELECT count(*) FROM silver_purchases)::BIGINT,
       (SELECT count(*) FROM classified_lines WHERE reason = 'duplicate')::BIGINT,
       (SELECT count(*) FROM classified_lines WHERE reason = 'amount')::BIGINT,
       (SELECT count(*) FROM classified_lines WHERE reason = 'orphan')::BIGINT, 'SUCCESS' AS status
UNION ALL
SELECT table_name, NULL::BIGINT, row_count, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, 'SUCCESS' FROM (
SELECT 'client_summary' AS table_name, (SELECT count(*) FROM client_summary)::BIGINT AS row_count
UNION ALL SELECT 'product_analytics', (SELECT count(*) FROM product_analytics)::BIGINT
UNION ALL SELECT 'monthly_sales', (SELECT count(*) FROM monthly_sales)::BIGINT
UNION ALL SELECT 'country_analytics', (SELECT count(*) FROM country_analytics)::BIGINT
)
