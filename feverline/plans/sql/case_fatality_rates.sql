WITH totals AS (
  SELECT disease, year, sum(cases) AS n, sum(deaths) AS total_deaths, total_deaths / n AS p,
         1.96::DOUBLE AS z
  FROM ${steps/filled_reports}
  WHERE disease IS NOT NULL AND date IS NOT NULL AND cases > 0 AND deaths BETWEEN 0 AND cases
  GROUP BY disease, year
)
SELECT disease, year, n AS total_cases, total_deaths, p AS fatality_rate,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
         AS lower_bound,
       (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
         AS upper_bound
FROM totals
