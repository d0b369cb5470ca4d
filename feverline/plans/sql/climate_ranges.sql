SELECT min(temp) AS min_kelvin, max(temp) AS max_kelvin,
       min(temp) - 273.15 AS min_celsius, max(temp) - 273.15 AS max_celsius,
       min(preci) AS min_preci, max(preci) AS max_preci
FROM ${steps/parsed_reports}
