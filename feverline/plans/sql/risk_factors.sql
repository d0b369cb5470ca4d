SELECT district, count(*) AS reports, avg(cases) AS mean_cases,
       avg(rainfall_mm) AS mean_rainfall_mm, avg(temp_celsius) AS mean_temp_celsius,
       avg(density_per_sqkm) AS mean_density
FROM ${clean_reports} WHERE district IS NOT NULL GROUP BY district
