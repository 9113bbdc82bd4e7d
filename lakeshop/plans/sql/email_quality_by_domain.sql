-- email_quality_by_domain: DuckDB statement body over the silver and gold expressions.
SELECT CASE WHEN email IS NULL THEN '(null)' WHEN position('@' IN email) = 0 THEN '(none)'
            ELSE reverse(split_part(reverse(email), '@', 1)) END AS domain,
       count(*)::BIGINT AS clients, count(*) FILTER (WHERE is_email_valid)::BIGINT AS valid,
       count(*) FILTER (WHERE NOT is_email_valid)::BIGINT AS invalid,
       round_even((count(*) FILTER (WHERE is_email_valid))::DOUBLE / (count(*))::DOUBLE * 100 * 100, 0) / 100 AS valid_pct
FROM silver_clients GROUP BY 1
