-- dashboard_snapshot: DuckDB statement body over the silver and gold expressions.
, panels AS (
  SELECT 'month' AS panel, row_number() OVER (ORDER BY annee_mois) AS rank, annee_mois AS label, revenu_total AS value, nb_ventes AS ventes FROM monthly_sales
  UNION ALL SELECT 'product', row_number() OVER (ORDER BY revenu_total DESC, produit), produit, revenu_total, nb_ventes FROM product_analytics
  UNION ALL SELECT 'country', row_number() OVER (ORDER BY revenu_total DESC, pays), pays, revenu_total, nb_achats FROM country_analytics
  UNION ALL SELECT 'client', row_number() OVER (ORDER BY montant_total DESC, id_client), nom, montant_total, nb_achats FROM client_summary
  UNION ALL SELECT 'kpi', 1, 'total_clients', count(*), NULL FROM client_summary
  UNION ALL SELECT 'kpi', 2, 'total_achats', sum(nb_achats), NULL FROM client_summary
  UNION ALL SELECT 'kpi', 3, 'chiffre_affaires', round(sum(montant_total::DECIMAL(38,6))::DOUBLE, 2), NULL FROM client_summary
  UNION ALL SELECT 'kpi', 4, 'panier_moyen', round(sum(montant_total::DECIMAL(38,6))::DOUBLE / sum(nb_achats), 2), NULL FROM client_summary
)
SELECT * FROM panels WHERE panel NOT IN ('product', 'client') OR rank <= 10
