-- monthly_growth: DuckDB statement body over the silver and gold expressions.
, keyed AS (
    SELECT *, strftime(strptime(annee_mois || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
    FROM monthly_sales
)
SELECT m.annee_mois, m.revenu_total, m.prev_month, p.revenu_total AS prev_revenue,
       CASE WHEN p.revenu_total IS NOT NULL AND p.revenu_total <> 0
            THEN round_even((m.revenu_total - p.revenu_total) / p.revenu_total * 100 * 100, 0) / 100 END
           AS revenue_change_pct,
       (m.nb_clients_uniques - p.nb_clients_uniques)::BIGINT AS buyers_change
FROM keyed m LEFT JOIN monthly_sales p ON p.annee_mois = m.prev_month
