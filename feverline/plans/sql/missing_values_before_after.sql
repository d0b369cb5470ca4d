WITH typed AS (
  SELECT week_of_outbreak AS week_label, state_ut AS state, district, disease, cases_text AS cases,
         deaths, day, mon, year, latitude, longitude, preci AS rainfall_mm, lai AS leaf_area_index,
         temp AS temp_celsius, date, temp, r.cases AS number
  FROM ${steps/parsed_reports} r WHERE kept
), sizes AS (
  SELECT count(*) AS records, count(cases) - count(number) AS junk FROM typed
), arrived AS (
  UNPIVOT (SELECT count(COLUMNS(* EXCLUDE number)) FROM typed) ON COLUMNS(*)
  INTO NAME column_name VALUE present_before
), cleaned AS (
  UNPIVOT (SELECT count(COLUMNS(*)) FROM ${steps/filled_reports}) ON COLUMNS(*)
  INTO NAME column_name VALUE present_after
)
SELECT column_name, records, records - present_before AS missing_before,
       if(column_name = 'cases', junk, 0) AS unreadable,
       present_after - present_before + unreadable AS filled,
       records - present_after AS missing_after
FROM arrived JOIN cleaned USING (column_name), sizes
