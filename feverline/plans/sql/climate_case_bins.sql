WITH points AS MATERIALIZED (
  UNPIVOT (SELECT cases, temp_celsius, rainfall_mm FROM ${steps/filled_reports} WHERE cases IS NOT NULL)
  ON temp_celsius, rainfall_mm INTO NAME variable VALUE x
), extent AS (
  SELECT variable, axis, min(v) - if(min(v) = max(v), 0.5, 0) AS low,
         max(v) + if(min(v) = max(v), 0.5, 0) AS high, unnest(range(30)) AS bin
  FROM (UNPIVOT points ON x, cases INTO NAME axis VALUE v) GROUP BY variable, axis
), bins AS (
  SELECT variable, axis, bin::INTEGER AS bin, low + bin * ((high - low) / 30) AS lower_edge,
         if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS upper_edge
  FROM extent
)
SELECT p.variable, a.bin AS x_bin, b.bin AS cases_bin, a.lower_edge AS x_lower,
       a.upper_edge AS x_upper, b.lower_edge AS cases_lower, b.upper_edge AS cases_upper,
       count(*) AS records
FROM points p
JOIN bins a ON a.variable = p.variable AND a.axis = 'x'
           AND x >= a.lower_edge AND (x < a.upper_edge OR a.bin = 29)
JOIN bins b ON b.variable = p.variable AND b.axis = 'cases'
           AND cases >= b.lower_edge AND (cases < b.upper_edge OR b.bin = 29)
GROUP BY ALL
