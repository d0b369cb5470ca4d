SELECT district_key, count(DISTINCT district) AS spellings, count(*) AS reports,
       coalesce(sum(cases), 0) AS total_cases
FROM ${steps/filled_reports} ANTI JOIN ${census_density} USING (district_key)
WHERE district IS NOT NULL GROUP BY district_key
