-- rfm_scores: DuckDB statement body over the silver and gold expressions.
, base AS (
    SELECT id_client, floor(date_diff('microsecond', dernier_achat, TIMESTAMP '2025-01-01 00:00:00') / 86400e6)::BIGINT AS recency_days, nb_achats AS frequency, montant_total AS monetary
    FROM client_summary WHERE nb_achats > 0 AND dernier_achat IS NOT NULL
), ranked AS (
    SELECT *, rank() OVER (ORDER BY recency_days DESC) - 1 AS r_worse,
           rank() OVER (ORDER BY frequency) - 1 AS f_worse,
           rank() OVER (ORDER BY monetary) - 1 AS m_worse,
           count(*) OVER () AS n
    FROM base
), scored AS (
    SELECT id_client, recency_days, frequency, monetary,
           least(5, 1 + floor(5 * r_worse / n))::INTEGER AS r_score,
           least(5, 1 + floor(5 * f_worse / n))::INTEGER AS f_score,
           least(5, 1 + floor(5 * m_worse / n))::INTEGER AS m_score
    FROM ranked
)
SELECT *, (r_score * 100 + f_score * 10 + m_score)::INTEGER AS rfm FROM scored
