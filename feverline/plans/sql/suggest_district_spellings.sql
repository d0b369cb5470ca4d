-- DuckDB's `levenshtein` counts bytes, so one edit is spelled out in code points here.
WITH unknown AS (
  SELECT r.district AS spelling, district_key AS a, count(*) AS reports
  FROM ${steps/parsed_reports} r LEFT JOIN district_spellings s ON s.spelling = r.district
  WHERE r.district IS NOT NULL
    AND coalesce(s.district, r.district) NOT IN (SELECT district FROM allowed_districts)
  GROUP BY ALL
), official AS (
  SELECT DISTINCT district,
         lower(regexp_replace(district, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS b
  FROM allowed_districts
), near AS (
  SELECT spelling, district, (a <> b)::INTEGER AS edits
  FROM unknown JOIN official ON abs(length(a) - length(b)) <= 1
  WHERE list_bool_or(list_transform(range(length(a) + 1), lambda i:
          left(a, i) = left(b, i)
          AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])))
  QUALIFY edits = min(edits) OVER (PARTITION BY spelling)
)
SELECT spelling, reports, min(district) AS suggestion, min(edits) AS edits,
       count(district) AS candidates
FROM unknown LEFT JOIN near USING (spelling) GROUP BY spelling, reports
