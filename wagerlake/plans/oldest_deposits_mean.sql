-- Mean gross amount of the 50 least recently updated deposits.
WITH oldest AS (SELECT gross_amount FROM deposit ORDER BY update_at, id LIMIT 50)
SELECT count(*) AS deposits, avg(CAST(gross_amount AS DOUBLE)) AS mean_gross_amount FROM oldest
