SELECT district, ors, risk_level,
       row_number() OVER (ORDER BY ors DESC NULLS LAST, district)::INTEGER AS ranking
FROM ${outbreak_risk_score} QUALIFY ranking <= 5
