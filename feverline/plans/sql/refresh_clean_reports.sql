WITH corrected AS MATERIALIZED ${upsert_report_corrections},
versions AS (
  SELECT false AS is_new, * FROM ${clean_reports}
  UNION ALL
  SELECT true, * FROM (WITH outbreak_reports AS (FROM corrected) FROM ${clean_reports})
), watched AS (
  SELECT is_new, record_id,
         struct_pack(district, disease, date, cases, deaths, cases_per_100k, cases_4wk_avg) AS v
  FROM versions
)
SELECT record_id,
       CASE WHEN o.is_new IS NULL THEN 'insert' WHEN n.is_new IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       unnest(coalesce(n.v, o.v))
FROM (FROM watched WHERE NOT is_new) o
FULL JOIN (FROM watched WHERE is_new) n USING (record_id)
WHERE o.v IS DISTINCT FROM n.v
