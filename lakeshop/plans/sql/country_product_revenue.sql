-- country_product_revenue: DuckDB statement body over the silver and gold expressions.
, pairs AS (
    SELECT c.pays, p.produit, count(*) AS n, sum((p.montant)::DECIMAL(38, 6)) AS total, count(DISTINCT p.id_client) AS buyers
    FROM silver_purchases p JOIN silver_clients c USING (id_client)
    WHERE c.pays IS NOT NULL AND p.produit IS NOT NULL GROUP BY ALL
)
SELECT pays, produit, n::BIGINT AS nb_ventes, round_even((total)::DOUBLE * 100, 0) / 100 AS revenu_total, buyers::BIGINT AS nb_clients_uniques,
       round_even((total)::DOUBLE / (sum(total) OVER (PARTITION BY pays))::DOUBLE * 100 * 100, 0) / 100 AS share_of_country_pct
FROM pairs
