-- next_product: DuckDB statement body over the silver and gold expressions.
, steps AS (
  SELECT id_client, produit, date_achat, lead(produit) OVER w AS next_produit, lead(date_achat) OVER w AS next_at
  FROM silver_purchases WHERE date_achat IS NOT NULL AND produit IS NOT NULL
  WINDOW w AS (PARTITION BY id_client ORDER BY date_achat, id_achat)
)
SELECT produit, next_produit, count(*) AS transitions, count(DISTINCT id_client) AS clients,
  count(*) / sum(count(*)) OVER (PARTITION BY produit) AS share,
  sum(date_diff('microsecond', date_achat, next_at))::DOUBLE / count(*) / 86400e6 AS mean_days
FROM steps WHERE next_produit IS NOT NULL GROUP BY produit, next_produit
