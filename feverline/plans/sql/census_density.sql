WITH keyed AS (
  SELECT lower(regexp_replace(district, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
           AS district_key,
         district, population, area_sq_km
  FROM district_census WHERE population > 0 AND area_sq_km > 0
)
SELECT *, round_even(population / area_sq_km * 100, 0) / 100 AS density_per_sqkm
FROM keyed QUALIFY row_number() OVER (PARTITION BY district_key ORDER BY district) = 1
