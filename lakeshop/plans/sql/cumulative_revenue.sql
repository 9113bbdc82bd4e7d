-- cumulative_revenue: DuckDB statement body over the silver and gold expressions.
, per_month AS (
    SELECT strftime(date_achat, '%Y-%m') AS annee_mois, sum((montant)::DECIMAL(38, 6)) AS total, count(*) AS n
    FROM silver_purchases WHERE date_achat IS NOT NULL GROUP BY 1
)
SELECT annee_mois, round_even((total)::DOUBLE * 100, 0) / 100 AS revenu_total,
       round_even((sum(total) OVER (ORDER BY annee_mois))::DOUBLE * 100, 0) / 100 AS cumul_revenu,
       (sum(n) OVER (ORDER BY annee_mois))::BIGINT AS cumul_ventes
FROM per_month
