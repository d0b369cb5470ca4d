SELECT count(*) AS records, count(DISTINCT state_ut) AS states,
       count(DISTINCT district) AS districts, count(DISTINCT disease) AS diseases,
       min(year) AS min_year, max(year) AS max_year,
       coalesce(sum(cases), 0) AS total_cases, coalesce(sum(deaths), 0) AS total_deaths,
       (SELECT sum(missing)::BIGINT FROM ${null_profile}) AS missing_cells
FROM ${steps/parsed_reports}
