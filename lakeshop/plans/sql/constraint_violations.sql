-- constraint_violations: DuckDB statement body over the silver and gold expressions.
SELECT 'client_summary' AS table_name, 'duplicate_key' AS "check", (SELECT count(*) FROM (SELECT id_client FROM client_summary WHERE id_client IS NOT NULL GROUP BY id_client HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'client_summary', 'null_key', (SELECT count(*) FROM client_summary WHERE id_client IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_email', (SELECT count(*) FROM client_summary WHERE email IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_valeur_client', (SELECT count(*) FROM client_summary WHERE valeur_client IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_nom', (SELECT count(*) FROM client_summary WHERE nom IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_pays', (SELECT count(*) FROM client_summary WHERE pays IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_nb_achats', (SELECT count(*) FROM client_summary WHERE nb_achats IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_montant_total', (SELECT count(*) FROM client_summary WHERE montant_total IS NULL)::BIGINT
UNION ALL SELECT 'client_summary', 'null_montant_moyen', (SELECT count(*) FROM client_summary WHERE montant_moyen IS NULL)::BIGINT
UNION ALL SELECT 'product_analytics' AS table_name, 'duplicate_key' AS "check", (SELECT count(*) FROM (SELECT produit FROM product_analytics WHERE produit IS NOT NULL GROUP BY produit HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'product_analytics', 'null_key', (SELECT count(*) FROM product_analytics WHERE produit IS NULL)::BIGINT
UNION ALL SELECT 'product_analytics', 'null_nb_ventes', (SELECT count(*) FROM product_analytics WHERE nb_ventes IS NULL)::BIGINT
UNION ALL SELECT 'product_analytics', 'null_revenu_total', (SELECT count(*) FROM product_analytics WHERE revenu_total IS NULL)::BIGINT
UNION ALL SELECT 'product_analytics', 'null_prix_moyen', (SELECT count(*) FROM product_analytics WHERE prix_moyen IS NULL)::BIGINT
UNION ALL SELECT 'product_analytics', 'null_nb_clients_uniques', (SELECT count(*) FROM product_analytics WHERE nb_clients_uniques IS NULL)::BIGINT
UNION ALL SELECT 'product_analytics', 'null_part_marche_pct', (SELECT count(*) FROM product_analytics WHERE part_marche_pct IS NULL)::BIGINT
UNION ALL SELECT 'monthly_sales' AS table_name, 'duplicate_key' AS "check", (SELECT count(*) FROM (SELECT annee_mois FROM monthly_sales WHERE annee_mois IS NOT NULL GROUP BY annee_mois HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'monthly_sales', 'null_key', (SELECT count(*) FROM monthly_sales WHERE annee_mois IS NULL)::BIGINT
UNION ALL SELECT 'monthly_sales', 'null_nb_ventes', (SELECT count(*) FROM monthly_sales WHERE nb_ventes IS NULL)::BIGINT
UNION ALL SELECT 'monthly_sales', 'null_revenu_total', (SELECT count(*) FROM monthly_sales WHERE revenu_total IS NULL)::BIGINT
UNION ALL SELECT 'monthly_sales', 'null_panier_moyen', (SELECT count(*) FROM monthly_sales WHERE panier_moyen IS NULL)::BIGINT
UNION ALL SELECT 'monthly_sales', 'null_nb_clients_uniques', (SELECT count(*) FROM monthly_sales WHERE nb_clients_uniques IS NULL)::BIGINT
UNION ALL SELECT 'country_analytics' AS table_name, 'duplicate_key' AS "check", (SELECT count(*) FROM (SELECT pays FROM country_analytics WHERE pays IS NOT NULL GROUP BY pays HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'country_analytics', 'null_key', (SELECT count(*) FROM country_analytics WHERE pays IS NULL)::BIGINT
