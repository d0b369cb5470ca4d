WITH counts AS (
  SELECT count(*) AS records,
         count(COLUMNS(['week_of_outbreak', 'state_ut', 'district', 'disease', 'cases', 'deaths',
                        'day', 'mon', 'year', 'latitude', 'longitude', 'preci', 'lai', 'temp']))
  FROM ${steps/parsed_reports}
)
SELECT column_name,
       CASE WHEN column_name IN ('week_of_outbreak', 'state_ut', 'district', 'disease') THEN 'string'
            WHEN column_name IN ('day', 'mon', 'year') THEN 'int' ELSE 'double' END AS data_type,
       records - present AS missing, present
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (records)) INTO NAME column_name VALUE present)
