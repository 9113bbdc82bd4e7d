-- amount_outliers: DuckDB statement body over the silver and gold expressions.
, named AS (SELECT id_achat, produit, montant FROM silver_purchases WHERE produit IS NOT NULL),
m AS (SELECT produit, median(montant) AS med FROM named GROUP BY produit),
s AS (SELECT n.produit, median(abs(n.montant - m.med)) AS mad FROM named n JOIN m USING (produit) GROUP BY n.produit)
SELECT n.id_achat, n.produit, n.montant, m.med AS median_amount, (n.montant - m.med) / s.mad AS score
FROM named n JOIN m USING (produit) JOIN s USING (produit)
WHERE s.mad > 0 AND abs(n.montant - m.med) > 10 * s.mad
