SELECT disease, count(*) AS records, row_number() OVER (ORDER BY count(*) DESC, disease) AS ranking
FROM outbreak_reports WHERE disease IS NOT NULL GROUP BY disease
