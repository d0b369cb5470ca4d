WITH readings AS (
  SELECT *, lower(regexp_replace(district, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
         AS district_key
  FROM climate_readings
)
SELECT record_id, reading_id, (date - observed_at::DATE)::INTEGER AS age_days,
       CASE WHEN isfinite(c.temp) THEN c.temp - 273.15 END AS temp_celsius,
       CASE WHEN isfinite(c.preci) THEN c.preci END AS rainfall_mm,
       CASE WHEN isfinite(humidity) THEN humidity END AS humidity
FROM ${steps/parsed_reports} r
LEFT JOIN readings c
  ON c.district_key = r.district_key AND observed_at::DATE BETWEEN date - 28 AND date
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY observed_at DESC, reading_id DESC) = 1
