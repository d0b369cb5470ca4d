-- The curated table without its census figures.
SELECT f.* REPLACE (coalesce(s.district, f.district) AS district)
FROM ${steps/filled_reports} f
LEFT JOIN district_spellings s ON s.spelling = f.district
WHERE coalesce(s.district, f.district) IN (SELECT district FROM allowed_districts)
