WITH RECURSIVE places AS MATERIALIZED (
  SELECT district, median(latitude) AS latitude, median(longitude) AS longitude, ors
  FROM ${steps/official_reports} JOIN ${risk_alert_bands} USING (district)
  WHERE ors IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY district, ors
), overall AS (
  SELECT count(*) AS n, avg(ors) AS m, stddev_pop(ors) AS s, min(ors) < max(ors) AS varies FROM places
), links AS MATERIALIZED (
  SELECT a.district, b.district AS other, b.ors
  FROM places a JOIN places b
    ON pow(sin(radians(a.latitude - b.latitude) / 2), 2)
       + cos(radians(a.latitude)) * cos(radians(b.latitude))
         * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
       <= pow(sin(50 / 6371 / 2), 2)
), tested AS MATERIALIZED (
  SELECT district, k AS neighbourhood_size,
         CASE WHEN k < n AND varies THEN (total - k * m) / (s * sqrt(k * (n - k) / (n - 1))) END AS z_score
  FROM (SELECT district, count(*) AS k, sum(ors) AS total FROM links GROUP BY district), overall
), hot AS (
  SELECT district FROM tested WHERE z_score > 1.96
), reached(district, origin) AS (
  SELECT district, district FROM hot
  UNION
  SELECT other, origin FROM reached JOIN links USING (district) WHERE other IN (FROM hot)
)
SELECT * FROM places JOIN tested USING (district)
LEFT JOIN (SELECT district, min(origin) AS zone FROM reached GROUP BY district) USING (district)
