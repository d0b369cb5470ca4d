WITH winners AS (
  SELECT * FROM report_corrections
  QUALIFY row_number() OVER (
    PARTITION BY record_id ORDER BY corrected_at DESC, correction_id DESC) = 1
), merged AS (
  SELECT * FROM outbreak_reports ANTI JOIN winners USING (record_id)
  UNION ALL BY NAME
  SELECT * FROM winners WHERE change_type <> 'delete'
)
SELECT record_id, week_of_outbreak, state_ut, district, disease, cases,
       CASE WHEN isfinite(deaths) THEN deaths END AS deaths, day, mon, year,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       CASE WHEN isfinite(preci) THEN preci END AS preci,
       CASE WHEN isfinite(lai) THEN lai END AS lai,
       CASE WHEN isfinite(temp) THEN temp END AS temp, correction_id
FROM merged
