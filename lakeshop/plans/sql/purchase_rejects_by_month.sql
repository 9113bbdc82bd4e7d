-- purchase_rejects_by_month: DuckDB statement body over the silver and gold expressions.
, per_month AS (
    SELECT strftime(landed_at, '%Y-%m') AS landed_month, count(*) AS lines,
           count(*) FILTER (WHERE reason = 'duplicate') AS d, count(*) FILTER (WHERE reason = 'amount') AS a,
           count(*) FILTER (WHERE reason = 'orphan') AS o
    FROM classified_lines GROUP BY 1
)
SELECT landed_month, lines::BIGINT AS landed_lines, r.reason, r.n::BIGINT AS rejected_lines,
       round_even(r.n::DOUBLE / lines::DOUBLE * 100 * 100, 0) / 100 AS share_pct
FROM per_month, LATERAL (VALUES ('duplicate', d), ('amount', a), ('orphan', o)) r(reason, n)
