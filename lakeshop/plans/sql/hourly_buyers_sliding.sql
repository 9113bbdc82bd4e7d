-- hourly_buyers_sliding: DuckDB statement body over the silver and gold expressions.
, bucketed AS (
    SELECT id_client, montant, time_bucket(INTERVAL 15 MINUTE, date_achat) AS b FROM silver_purchases WHERE date_achat IS NOT NULL
), windows AS (
    SELECT b - k * INTERVAL 15 MINUTE AS window_start, id_client, montant FROM bucketed, range(4) r(k)
)
SELECT window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(DISTINCT id_client)::BIGINT AS buyers,
       count(*)::BIGINT AS nb_ventes, round_even((sum((montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100 AS revenu_total
FROM windows GROUP BY window_start
