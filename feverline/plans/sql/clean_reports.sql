SELECT * EXCLUDE (temp, area_sq_km) FROM ${steps/enriched_reports}
