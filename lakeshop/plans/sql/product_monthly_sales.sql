-- product_monthly_sales: DuckDB statement body over the silver and gold expressions.
SELECT produit, strftime(date_achat, '%Y-%m') AS annee_mois, count(*)::BIGINT AS nb_ventes,
       round_even((sum((montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100 AS revenu_total,
       round_even(sum((montant)::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS prix_moyen,
       count(DISTINCT id_client)::BIGINT AS nb_clients_uniques
FROM silver_purchases WHERE produit IS NOT NULL AND date_achat IS NOT NULL GROUP BY 1, 2
