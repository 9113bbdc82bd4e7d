-- sales_by_country: DuckDB statement body over the silver and gold expressions.
SELECT (row_number() OVER (ORDER BY revenu_total DESC NULLS LAST, pays))::BIGINT AS rank,
       pays, nb_achats, revenu_total, panier_moyen, nb_clients_actifs, nb_clients_total,
       revenu_par_client, taux_conversion_pct
FROM country_analytics
