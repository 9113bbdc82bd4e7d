-- product_pairs: DuckDB statement body over the silver and gold expressions.
, owned AS (SELECT DISTINCT id_client, produit FROM silver_purchases WHERE produit IS NOT NULL),
buyers AS (SELECT produit, count(*) AS n FROM owned GROUP BY produit),
total AS (SELECT count(DISTINCT id_client) AS n FROM owned),
pairs AS (
    SELECT a.produit AS product_a, b.produit AS product_b, count(*) AS common
    FROM owned a JOIN owned b ON a.id_client = b.id_client AND a.produit < b.produit GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.common::BIGINT AS common_buyers,
       p.common / t.n AS support, p.common * t.n / (ba.n * bb.n) AS lift
FROM pairs p JOIN buyers ba ON ba.produit = p.product_a JOIN buyers bb ON bb.produit = p.product_b, total t
WHERE p.common >= 20
