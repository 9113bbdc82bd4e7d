-- global_kpis: DuckDB statement body over the silver and gold expressions.
, kpi AS (
    SELECT count(*) AS clients, coalesce(sum(nb_achats), 0) AS purchases,
           coalesce(sum((montant_total)::DECIMAL(38, 6)), 0) AS revenue
    FROM client_summary
)
SELECT clients::BIGINT AS total_clients, purchases::BIGINT AS total_achats,
       round_even((revenue)::DOUBLE * 100, 0) / 100 AS chiffre_affaires,
       CASE WHEN purchases = 0 THEN 0.0 ELSE round_even(revenue::DOUBLE / purchases::DOUBLE * 100, 0) / 100 END
           AS panier_moyen,
       coalesce((SELECT pays FROM country_analytics WHERE pays IS NOT NULL
                 ORDER BY revenu_total DESC, pays LIMIT 1), 'N/A') AS top_pays,
       coalesce((SELECT produit FROM product_analytics WHERE produit IS NOT NULL
                 ORDER BY revenu_total DESC, produit LIMIT 1), 'N/A') AS top_produit
FROM kpi
