SELECT row_number() OVER (ORDER BY district, disease, year, mon, day, record_id)::INTEGER AS ranking,
       record_id, district, disease, year, mon, cases, temp_celsius, rainfall_mm, density_per_sqkm,
       cases_per_100k
FROM ${clean_reports} QUALIFY ranking <= 5
