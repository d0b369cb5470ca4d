WITH rated AS (SELECT *, state_key AS scope FROM ${clean_every_state})
SELECT scope AS state_key, district, reports, ors, risk_level,
       row_number() OVER (PARTITION BY scope ORDER BY ors DESC NULLS LAST, district) AS ranking
FROM ${steps/score}
