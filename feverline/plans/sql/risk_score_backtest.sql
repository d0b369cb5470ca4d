WITH outcomes AS (
  SELECT year::BIGINT - 1 AS year_before, district, sum(cases) AS cases
  FROM ${steps/official_reports} GROUP BY ALL
), followed AS (
  SELECT r.year, ors, ranking, coalesce(cases, 0) AS outcome
  FROM ${yearly_risk_ranking} r
  LEFT JOIN outcomes o ON year_before = r.year AND o.district = r.district
  WHERE ors IS NOT NULL AND r.year IN (SELECT year_before FROM outcomes)
), mean_ranks AS (
  SELECT *,
         rank() OVER (PARTITION BY year ORDER BY ors)
           + (count(*) OVER (PARTITION BY year, ors) - 1) / 2 AS x,
         rank() OVER (PARTITION BY year ORDER BY outcome)
           + (count(*) OVER (PARTITION BY year, outcome) - 1) / 2 AS y
  FROM followed
)
SELECT year, count(*) AS districts,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation,
       sum(outcome) AS next_year_cases, sum(outcome) FILTER (ranking <= 10) AS top_ten_cases,
       top_ten_cases / nullif(next_year_cases, 0) AS top_ten_share
FROM mean_ranks GROUP BY year
