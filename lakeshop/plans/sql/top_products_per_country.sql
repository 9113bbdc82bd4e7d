-- top_products_per_country: DuckDB statement body over the silver and gold expressions.
, pairs AS (
    SELECT c.pays, p.produit, sum((p.montant)::DECIMAL(38, 6)) AS total
    FROM silver_purchases p JOIN silver_clients c USING (id_client)
    WHERE c.pays IS NOT NULL AND p.produit IS NOT NULL GROUP BY ALL
), ranked AS (SELECT *, row_number() OVER (PARTITION BY pays ORDER BY total DESC, produit) AS rank FROM pairs)
SELECT pays, rank::INTEGER AS rank, produit, round_even((total)::DOUBLE * 100, 0) / 100 AS revenu_total FROM ranked WHERE rank <= 3
