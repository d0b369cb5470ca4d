WITH rated AS (
  SELECT '' AS scope, r.district, r.cases, preci AS rainfall_mm, temp - 273.15 AS temp_celsius,
         density_per_sqkm
  FROM ${steps/parsed_reports} r JOIN ${stream_enrich_reports} USING (record_id) WHERE kept
)
SELECT district, reports, ors, risk_level FROM ${steps/score}
