-- Distinct (request, local date) covered by a study request's inclusive ranges.
SELECT DISTINCT id_projet, no_demande, CAST(d AS DATE) AS date_lecture
FROM (SELECT id_projet, no_demande, unnest(dates_collecte) AS r FROM studies) s,
     LATERAL (SELECT unnest(generate_series(CAST(r."from" AS TIMESTAMP), CAST(r."to" AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
WHERE r."from" IS NOT NULL AND r."to" IS NOT NULL AND r."from" <= r."to"
