WITH repaired AS (
    SELECT reports.district AS spelling, coalesce(fixes.district, reports.district) AS district
    FROM outbreak_reports AS reports
    LEFT JOIN district_spellings AS fixes ON reports.district = fixes.spelling
    WHERE contains(lower(state_ut), 'tamil')
)
SELECT district, count(DISTINCT spelling) AS spellings, count(*) AS reports,
    count(*) FILTER (spelling <> district) AS repaired_reports
FROM repaired
WHERE district IN (SELECT district FROM allowed_districts)
GROUP BY district
