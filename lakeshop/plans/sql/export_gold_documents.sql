-- export_gold_documents: DuckDB statement body over the silver and gold expressions.
SELECT 'client_summary' AS table_name, count(*)::BIGINT AS documents, (count(*) FILTER (WHERE id_client IS NULL) + count(*) FILTER (WHERE nom IS NULL) + count(*) FILTER (WHERE email IS NULL) + count(*) FILTER (WHERE date_inscription IS NULL) + count(*) FILTER (WHERE pays IS NULL) + count(*) FILTER (WHERE is_email_valid IS NULL) + count(*) FILTER (WHERE processed_at IS NULL) + count(*) FILTER (WHERE nb_achats IS NULL) + count(*) FILTER (WHERE montant_total IS NULL) + count(*) FILTER (WHERE montant_moyen IS NULL) + count(*) FILTER (WHERE montant_min IS NULL) + count(*) FILTER (WHERE montant_max IS NULL) + count(*) FILTER (WHERE premier_achat IS NULL) + count(*) FILTER (WHERE dernier_achat IS NULL) + count(*) FILTER (WHERE produit_favori IS NULL) + count(*) FILTER (WHERE jours_depuis_inscription IS NULL) + count(*) FILTER (WHERE valeur_client IS NULL))::BIGINT AS null_fields FROM client_summary
UNION ALL
SELECT 'product_analytics' AS table_name, count(*)::BIGINT AS documents, (count(*) FILTER (WHERE produit IS NULL) + count(*) FILTER (WHERE nb_ventes IS NULL) + count(*) FILTER (WHERE revenu_total IS NULL) + count(*) FILTER (WHERE prix_moyen IS NULL) + count(*) FILTER (WHERE prix_min IS NULL) + count(*) FILTER (WHERE prix_max IS NULL) + count(*) FILTER (WHERE nb_clients_uniques IS NULL) + count(*) FILTER (WHERE premiere_vente IS NULL) + count(*) FILTER (WHERE derniere_vente IS NULL) + count(*) FILTER (WHERE part_marche_pct IS NULL) + count(*) FILTER (WHERE processed_at IS NULL))::BIGINT AS null_fields FROM product_analytics
UNION ALL
SELECT 'monthly_sales' AS table_name, count(*)::BIGINT AS documents, (count(*) FILTER (WHERE annee_mois IS NULL) + count(*) FILTER (WHERE nb_ventes IS NULL) + count(*) FILTER (WHERE revenu_total IS NULL) + count(*) FILTER (WHERE panier_moyen IS NULL) + count(*) FILTER (WHERE nb_clients_uniques IS NULL) + count(*) FILTER (WHERE top_produit IS NULL) + count(*) FILTER (WHERE processed_at IS NULL))::BIGINT AS null_fields FROM monthly_sales
UNION ALL
SELECT 'country_analytics' AS table_name, count(*)::BIGINT AS documents, (count(*) FILTER (WHERE pays IS NULL) + count(*) FILTER (WHERE nb_achats IS NULL) + count(*) FILTER (WHERE revenu_total IS NULL) + count(*) FILTER (WHERE panier_moyen IS NULL) + count(*) FILTER (WHERE nb_clients_actifs IS NULL) + count(*) FILTER (WHERE nb_clients_total IS NULL) + count(*) FILTER (WHERE revenu_par_client IS NULL) + count(*) FILTER (WHERE taux_conversion_pct IS NULL) + count(*) FILTER (WHERE processed_at IS NULL))::BIGINT AS null_fields FROM country_analytics
