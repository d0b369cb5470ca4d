WITH names AS ${surge_feature_names}
SELECT record_id, temp_celsius, rainfall_mm, leaf_area_index, mon, f.cases,
       a.number::INTEGER AS district_feature, b.number::INTEGER AS disease_feature,
       (SELECT count(*)::INTEGER FROM names) AS feature_count, surge
FROM ${steps/filled_reports} f
JOIN ${surge_labels} USING (record_id)
LEFT JOIN names a ON a.feature = 'district_' || f.district
LEFT JOIN names b ON b.feature = 'disease_' || f.disease
WHERE temp_celsius + rainfall_mm + leaf_area_index + f.cases IS NOT NULL
