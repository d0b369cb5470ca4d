WITH scoped AS (
  SELECT *, state_key AS scope FROM ${steps/parsed_reports} WHERE state_ut IS NOT NULL
)
SELECT * EXCLUDE (temp, area_sq_km, scope), scope AS state_key FROM ${steps/enrich}
