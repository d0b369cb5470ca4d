SELECT row_number() OVER (ORDER BY record_id)::INTEGER AS ranking, * EXCLUDE (received_at)
FROM outbreak_reports QUALIFY ranking <= 10
