SELECT * FROM forecast_log WHERE probability BETWEEN 0 AND 1 AND outcome IN (0, 1)
