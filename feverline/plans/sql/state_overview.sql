SELECT state_ut, kept, count(*) AS records, count(DISTINCT district) AS districts,
       count(DISTINCT disease) AS diseases, min(year) AS min_year, max(year) AS max_year
FROM ${steps/parsed_reports} WHERE state_ut IS NOT NULL GROUP BY ALL
