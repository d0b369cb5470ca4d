-- `fill`, with census figures and rates.
WITH census AS ${census_density}
SELECT record_id, week_label, state, f.district, disease, cases, deaths, day, mon, year, latitude,
       longitude, rainfall_mm, leaf_area_index, temp_celsius, date,
       coalesce(c.population, m.population) AS population,
       coalesce(c.density_per_sqkm, m.density) AS density_per_sqkm,
       round_even(cases / coalesce(c.population, m.population) * 100000 * 10000, 0) / 10000
         AS cases_per_100k,
       season, quarter, round_even(recent_mean * 100, 0) / 100 AS cases_4wk_avg,
       temp, c.area_sq_km::DOUBLE AS area_sq_km, scope
FROM ${steps/fill} f
LEFT JOIN census c USING (district_key)
LEFT JOIN ${steps/census_medians} m ON true
