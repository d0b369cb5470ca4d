SELECT record_id, state_ut AS state, r.district, disease, cases, coalesce(deaths, 0) AS deaths, date,
       round_even((temp - 273.15) * 100, 0) / 100 AS temp_celsius, preci AS rainfall_mm,
       coalesce(c.population, m.population) AS population,
       coalesce(c.density_per_sqkm, m.density) AS density_per_sqkm,
       round_even(cases / coalesce(c.population, m.population) * 100000 * 10000, 0) / 10000
         AS cases_per_100k,
       CASE WHEN mon IN (12, 1, 2) THEN 'Winter' WHEN mon IN (3, 4, 5) THEN 'Summer'
            WHEN mon IN (6, 7, 8, 9) THEN 'Monsoon' WHEN mon IN (10, 11) THEN 'Post-Monsoon'
       END AS season
FROM ${steps/parsed_reports} r
LEFT JOIN ${census_density} c USING (district_key)
LEFT JOIN ${steps/census_medians} m ON true
