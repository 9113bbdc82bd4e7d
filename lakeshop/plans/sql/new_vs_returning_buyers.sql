-- new_vs_returning_buyers: DuckDB statement body over the silver and gold expressions.
, per_month AS (
    SELECT id_client, strftime(date_achat, '%Y-%m') AS annee_mois, sum((montant)::DECIMAL(38, 6)) AS total
    FROM silver_purchases WHERE date_achat IS NOT NULL GROUP BY ALL
), flagged AS (
    SELECT *, annee_mois = min(annee_mois) OVER (PARTITION BY id_client) AS is_new FROM per_month
)
SELECT annee_mois, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE is_new)::BIGINT AS new_buyers,
       (count(*) - count(*) FILTER (WHERE is_new))::BIGINT AS returning_buyers,
       coalesce(round_even((sum(total) FILTER (WHERE is_new))::DOUBLE * 100, 0) / 100, 0.0) AS new_revenue
FROM flagged GROUP BY annee_mois
