SELECT forecast_id, forecaster, district, disease, probability,
       (probability >= 0.2)::INTEGER AS prediction
FROM forecast_log WHERE probability BETWEEN 0 AND 1
