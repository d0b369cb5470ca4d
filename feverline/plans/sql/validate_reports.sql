WITH checked AS (
  SELECT record_id, [
    if(state_ut IS NULL OR r.district IS NULL OR disease IS NULL, 'missing_key', NULL),
    if(cases_text IS NULL, 'missing_cases', NULL),
    if(cases_text IS NOT NULL AND cases IS NULL, 'bad_cases', NULL),
    if(date IS NULL, 'bad_date', NULL),
    if(preci IS NULL OR lai IS NULL OR temp IS NULL, 'missing_climate', NULL),
    if(r.district IS NOT NULL AND c.district IS NULL, 'no_census', NULL),
    if(r.district IS NOT NULL
       AND coalesce(s.district, r.district) NOT IN (SELECT district FROM allowed_districts),
       'district_not_allowed', NULL),
    if(record_id > min(record_id) OVER (
         PARTITION BY week_of_outbreak, state_ut, r.district, disease, cases_text, deaths, day, mon,
                      year, latitude, longitude, preci, lai, temp), 'repeated', NULL)
  ] AS problems
  FROM ${steps/parsed_reports} r
  LEFT JOIN ${census_density} c USING (district_key)
  LEFT JOIN district_spellings s ON s.spelling = r.district
)
SELECT * FROM (SELECT record_id, unnest(problems) AS problem FROM checked) WHERE problem IS NOT NULL
