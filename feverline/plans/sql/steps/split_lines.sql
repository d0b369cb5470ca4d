-- The lines below the headers, with their fields, their header's names and any reason to reject them.
WITH split AS (
  SELECT *,
         regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
         list_transform(
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
  FROM report_lines
), headers AS (
  SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names,
         ['cases', 'day', 'deaths', 'disease', 'district', 'lai', 'latitude', 'longitude', 'mon',
          'preci', 'state_ut', 'temp', 'week_of_outbreak', 'year'] AS wanted
  FROM split WHERE line_no = 1 AND well_quoted
)
SELECT s.*, h.names,
       CASE WHEN h.names IS NULL THEN 'bad_header'
            WHEN NOT well_quoted THEN 'bad_quoting'
            WHEN len(fields) > len(h.names) THEN 'too_many_fields' END AS reason
FROM split s
LEFT JOIN (
  SELECT * FROM headers
  WHERE list_sort(list_filter(names, lambda n: list_contains(wanted, n))) = wanted
) h USING (file_name)
WHERE line_no <> 1 AND line_text <> ''
