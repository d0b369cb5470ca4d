WITH celsius AS (
  SELECT temp - 273.15 AS x FROM ${steps/parsed_reports} WHERE temp IS NOT NULL
), extent AS (
  SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
         unnest(range(30)) AS bin
  FROM celsius HAVING count(*) > 0
), bins AS (
  SELECT bin::INTEGER AS bin, low + bin * ((high - low) / 30) AS lower_edge,
         if(bin = 29, high, low + (bin + 1) * ((high - low) / 30)) AS upper_edge
  FROM extent
)
SELECT bins.*, count(x) AS records
FROM bins LEFT JOIN celsius ON x >= lower_edge AND (x < upper_edge OR bin = 29) GROUP BY ALL
