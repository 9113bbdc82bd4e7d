-- registration_cohort_retention: DuckDB statement body over the silver and gold expressions.
, regs AS (
    SELECT id_client, date_inscription, strftime(date_inscription, '%Y-%m') AS cohort
    FROM silver_clients WHERE date_inscription IS NOT NULL
), sizes AS (SELECT cohort, count(*) AS n FROM regs GROUP BY cohort),
active AS (
    SELECT r.cohort,
           ((year(p.date_achat) - year(r.date_inscription)) * 12 + month(p.date_achat) - month(r.date_inscription))::INTEGER
               AS months_after,
           count(DISTINCT p.id_client) AS active_clients
    FROM silver_purchases p JOIN regs r USING (id_client) WHERE p.date_achat IS NOT NULL GROUP BY ALL
)
SELECT a.cohort, a.months_after, s.n::BIGINT AS cohort_size, a.active_clients::BIGINT AS active_clients,
       round_even((a.active_clients)::DOUBLE / (s.n)::DOUBLE * 100 * 100, 0) / 100 AS retention_pct
FROM active a JOIN sizes s USING (cohort)
