-- top_product_share_by_month: DuckDB statement body over the silver and gold expressions.
, month_total AS (
    SELECT strftime(date_achat, '%Y-%m') AS annee_mois, sum((montant)::DECIMAL(38, 6)) AS total FROM silver_purchases WHERE date_achat IS NOT NULL GROUP BY 1
)
SELECT t.annee_mois, t.top_produit, round_even((t.top_total)::DOUBLE * 100, 0) / 100 AS top_revenue, round_even((t.top_total)::DOUBLE / (m.total)::DOUBLE * 100 * 100, 0) / 100 AS top_share_pct
FROM month_top t JOIN month_total m USING (annee_mois)
WHERE t.annee_mois IN (SELECT annee_mois FROM monthly_sales WHERE top_produit IS NOT NULL)
