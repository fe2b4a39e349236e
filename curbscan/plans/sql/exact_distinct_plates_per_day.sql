-- Exact distinct plates per local date, the value the estimate approximates.
SELECT date_lecture, CAST(count(DISTINCT CASE WHEN plaque <> 'NULL' THEN plaque END) AS DOUBLE) AS plates_est
FROM plate_reads GROUP BY date_lecture
