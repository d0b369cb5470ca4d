-- The clean table with the Kelvin temperature and the census area.
WITH scoped AS (SELECT *, '' AS scope FROM ${steps/parsed_reports} WHERE kept)
SELECT * EXCLUDE (scope) FROM ${steps/enrich}
