-- hourly_sales: DuckDB statement body over the silver and gold expressions.
SELECT hour(date_achat)::INTEGER AS heure, count(*)::BIGINT AS nb_ventes,
       round_even((sum((montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100 AS revenu_total
FROM silver_purchases WHERE date_achat IS NOT NULL GROUP BY 1
