-- basket_size_histogram: DuckDB statement body over the silver and gold expressions.
, bands AS (
    SELECT * FROM (VALUES ('0-10', NULL, 10), ('10-50', 10, 50), ('50-100', 50, 100), ('100-500', 100, 500),
                          ('500-1000', 500, 1000), ('1000+', 1000, NULL)) t(band, lo, hi)
)
SELECT b.band, count(p.montant)::BIGINT AS nb_ventes, coalesce(round_even((sum((p.montant)::DECIMAL(38, 6)))::DOUBLE * 100, 0) / 100, 0.0) AS revenu_total
FROM bands b LEFT JOIN silver_purchases p
  ON (b.lo IS NULL OR p.montant >= b.lo) AND (b.hi IS NULL OR p.montant < b.hi)
GROUP BY b.band
