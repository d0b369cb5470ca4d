-- The raw reports with every measure as a finite number or null, and with their date and name keys.
SELECT * REPLACE (
         CASE WHEN regexp_full_match(cases, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
               AND isfinite(try_cast(cases AS DOUBLE)) THEN try_cast(cases AS DOUBLE) END AS cases,
         CASE WHEN isfinite(deaths) THEN deaths END AS deaths,
         CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
         CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
         CASE WHEN isfinite(preci) THEN preci END AS preci,
         CASE WHEN isfinite(lai) THEN lai END AS lai,
         CASE WHEN isfinite(temp) THEN temp END AS temp),
       outbreak_reports.cases AS cases_text,
       CASE WHEN year BETWEEN 1678 AND 2261 THEN try(make_date(year, mon, day)) END AS date,
       lower(regexp_replace(district, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS district_key,
       lower(regexp_replace(state_ut, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS state_key,
       coalesce(state_ut ILIKE '%tamil%', false) AS kept
FROM outbreak_reports
