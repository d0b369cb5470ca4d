SELECT record_id, district, disease, date,
       coalesce(sum(cases) FILTER (district IS NOT NULL AND disease IS NOT NULL) OVER (
         PARTITION BY district, disease ORDER BY date - DATE '1970-01-01'
         RANGE BETWEEN 14 FOLLOWING AND 28 FOLLOWING), 0) AS future_cases,
       surge_threshold,
       CASE WHEN date + 28 <= max(date) OVER ()
            THEN if(future_cases > surge_threshold + 1e-12 * abs(surge_threshold), 1, 0) END AS surge
FROM ${surge_labels}
