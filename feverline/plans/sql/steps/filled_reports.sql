-- The clean table without its census figures.
WITH scoped AS (SELECT *, '' AS scope FROM ${steps/parsed_reports} WHERE kept)
SELECT * FROM ${steps/fill}
