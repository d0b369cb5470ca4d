WITH cells AS (
  SELECT line_id, file_name, unnest(names) AS name, unnest(fields) AS field
  FROM ${steps/split_lines} WHERE reason IS NULL
), typed AS (
  SELECT *,
         CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
              THEN field END AS text,
         CASE WHEN regexp_full_match(field, '[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*')
               AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number,
         CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS whole
  FROM cells
)
SELECT line_id, file_name,
       max(text) FILTER (name = 'week_of_outbreak') AS week_of_outbreak,
       max(text) FILTER (name = 'state_ut') AS state_ut,
       max(text) FILTER (name = 'district') AS district,
       max(text) FILTER (name = 'disease') AS disease,
       max(text) FILTER (name = 'cases') AS cases,
       max(number) FILTER (name = 'deaths') AS deaths,
       max(whole) FILTER (name = 'day') AS day,
       max(whole) FILTER (name = 'mon') AS mon,
       max(whole) FILTER (name = 'year') AS year,
       max(number) FILTER (name = 'latitude') AS latitude,
       max(number) FILTER (name = 'longitude') AS longitude,
       max(number) FILTER (name = 'preci') AS preci,
       max(number) FILTER (name = 'lai') AS lai,
       max(number) FILTER (name = 'temp') AS temp
FROM typed GROUP BY line_id, file_name
