-- weekday_sales: DuckDB statement body over the silver and gold expressions.
SELECT jour_semaine, count(*)::BIGINT AS nb_ventes, round_even((sum((montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100 AS revenu_total,
       count(DISTINCT id_client)::BIGINT AS nb_clients_uniques
FROM silver_purchases WHERE jour_semaine IS NOT NULL GROUP BY jour_semaine
