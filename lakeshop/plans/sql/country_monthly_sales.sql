-- country_monthly_sales: DuckDB statement body over the silver and gold expressions.
SELECT c.pays, strftime(p.date_achat, '%Y-%m') AS annee_mois, count(*)::BIGINT AS nb_ventes,
       round_even((sum((p.montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100 AS revenu_total,
       round_even(sum((p.montant)::DECIMAL(38, 6))::DOUBLE / count(*) * 100, 0) / 100 AS panier_moyen,
       count(DISTINCT p.id_client)::BIGINT AS nb_clients_uniques
FROM silver_purchases p JOIN silver_clients c USING (id_client)
WHERE c.pays IS NOT NULL AND p.date_achat IS NOT NULL GROUP BY 1, 2
