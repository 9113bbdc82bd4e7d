-- list_products: DuckDB statement body over the silver and gold expressions.
SELECT (row_number() OVER (ORDER BY revenu_total DESC NULLS LAST, produit))::BIGINT AS rank,
       produit, nb_ventes, revenu_total, prix_moyen, nb_clients_uniques, part_marche_pct, (SELECT count(*) FROM product_analytics)::BIGINT AS total
FROM product_analytics
