SELECT median(population::DOUBLE) AS population, median(density_per_sqkm) AS density
FROM ${census_density}
