-- top_products: DuckDB statement body over the silver and gold expressions.
, ranked AS (
    SELECT *, row_number() OVER (ORDER BY revenu_total DESC NULLS LAST, produit) AS rank FROM product_analytics
)
SELECT rank::BIGINT AS rank, produit, nb_ventes, revenu_total, prix_moyen, nb_clients_uniques, part_marche_pct FROM ranked WHERE rank <= 5
