WITH raw AS (
  SELECT r.*, c.area_sq_km
  FROM ${steps/parsed_reports} r LEFT JOIN ${census_density} c USING (district_key)
), staged AS (
  SELECT 1 AS stage_no, district, [length(cases_text), deaths, preci, lai, temp] AS cells, area_sq_km
  FROM raw
  UNION ALL
  SELECT 2, district, [length(cases_text), deaths, preci, lai, temp], area_sq_km FROM raw WHERE kept
  UNION ALL
  SELECT 3, district, [cases, deaths, preci, lai, temp], area_sq_km FROM raw WHERE kept
  UNION ALL
  SELECT 4, district, [cases, deaths, rainfall_mm, leaf_area_index, temp_celsius], area_sq_km
  FROM ${steps/enriched_reports}
  UNION ALL
  SELECT 5, district, [cases, deaths, rainfall_mm, leaf_area_index, temp_celsius], area_sq_km
  FROM ${curate_reports}
)
SELECT stage, stage_no, count(cells) AS records, count(DISTINCT district) AS districts,
       coalesce(sum(5 - list_count(cells)), 0)::BIGINT AS missing_cells,
       count(cells) FILTER (area_sq_km IS NULL) AS unmatched_records
FROM (VALUES ('raw', 1), ('filtered', 2), ('typed', 3), ('filled', 4), ('curated', 5))
       stages(stage, stage_no)
LEFT JOIN staged USING (stage_no)
GROUP BY ALL
