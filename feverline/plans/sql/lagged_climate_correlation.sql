WITH totals AS (
  SELECT district_key, disease, year * 12 + mon AS month, sum(cases) AS cases
  FROM ${steps/parsed_reports}
  WHERE district IS NOT NULL AND disease IS NOT NULL AND date IS NOT NULL AND cases IS NOT NULL
  GROUP BY 1, 2, 3
), readings AS (
  SELECT lower(regexp_replace(district, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
         AS district_key,
         year(observed_at) * 12 + month(observed_at) AS month,
         unnest(['temp', 'preci', 'humidity']) AS variable, unnest([temp, preci, humidity]) AS x
  FROM (SELECT DISTINCT ON (reading_id) * FROM climate_readings)
), weather AS (
  SELECT district_key, month, variable, if(min(x) = max(x), min(x), avg(x)) AS mean
  FROM readings WHERE isfinite(x) GROUP BY 1, 2, 3
), wanted AS (
  SELECT *, unnest(range(4)) AS lag_months
  FROM (SELECT *, unnest(['temp', 'preci', 'humidity']) AS variable FROM totals)
), points AS (
  SELECT {'disease': disease, 'variable': t.variable, 'lag_months': lag_months::INTEGER} AS key,
         mean AS x, cases AS y
  FROM wanted t LEFT JOIN weather w
    ON w.district_key = t.district_key AND w.variable = t.variable AND w.month = t.month - lag_months
)
SELECT unnest(key), pairs, correlation FROM ${steps/fit}
