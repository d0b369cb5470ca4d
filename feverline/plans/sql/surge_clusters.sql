WITH RECURSIVE surges AS MATERIALIZED (
  SELECT s.*, radians(latitude) AS lat, radians(longitude) AS lon
  FROM ${detect_surges} s JOIN ${steps/parsed_reports} r USING (record_id)
  WHERE s.disease IS NOT NULL AND s.date IS NOT NULL AND latitude + longitude IS NOT NULL
), links AS MATERIALIZED (
  SELECT a.record_id AS one, b.record_id AS other
  FROM surges a JOIN surges b ON a.disease = b.disease AND abs(a.date - b.date) <= 14
  WHERE pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)
        <= pow(sin(50 / 6371 / 2), 2)
), reached(record_id, origin) AS (
  SELECT one, one FROM links GROUP BY one HAVING one = min(other)
  UNION
  SELECT other, origin FROM reached JOIN links ON one = record_id WHERE other > origin
), clusters AS (
  SELECT record_id, min(origin) AS cluster_id FROM reached GROUP BY record_id
)
SELECT record_id, disease, cluster_id, count(*) OVER w AS cluster_reports,
       count(DISTINCT district) OVER w AS cluster_districts,
       min(date) OVER w AS first_date, max(date) OVER w AS last_date
FROM surges JOIN clusters USING (record_id) WINDOW w AS (PARTITION BY cluster_id)
