SELECT * EXCLUDE (tokens) REPLACE (
         if(list_contains(tokens, week_label), NULL, week_label) AS week_label,
         if(list_contains(tokens, district), NULL, district) AS district,
         if(list_contains(tokens, disease), NULL, disease) AS disease)
FROM (SELECT *, ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'] AS tokens
      FROM ${clean_reports})
