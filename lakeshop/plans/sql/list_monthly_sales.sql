-- list_monthly_sales: DuckDB statement body over the silver and gold expressions.
SELECT (row_number() OVER (ORDER BY annee_mois))::BIGINT AS rank,
       annee_mois, nb_ventes, revenu_total, panier_moyen, nb_clients_uniques, top_produit,
       (SELECT count(*) FROM monthly_sales)::BIGINT AS total
FROM monthly_sales
