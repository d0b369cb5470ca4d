WITH rated AS (
  SELECT *, year AS scope FROM ${curate_reports} WHERE year IS NOT NULL
), ranked AS (
  SELECT scope AS year, district, ors, risk_level,
         row_number() OVER (PARTITION BY scope ORDER BY ors DESC NULLS LAST, district) AS ranking
  FROM ${steps/score}
)
SELECT r.*, p.ors AS previous_ors, p.ranking AS previous_ranking
FROM ranked r LEFT JOIN ranked p ON p.district = r.district AND p.year = r.year::BIGINT - 1
