SELECT disease, records, ranking::INTEGER AS ranking FROM ${disease_counts} WHERE ranking <= 8
