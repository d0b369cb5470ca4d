SELECT e.* REPLACE (coalesce(s.district, e.district) AS district,
                    coalesce(season, 'Post-Monsoon') AS season)
FROM ${steps/enriched_reports} e
LEFT JOIN district_spellings s ON s.spelling = e.district
WHERE coalesce(s.district, e.district) IN (SELECT district FROM allowed_districts)
