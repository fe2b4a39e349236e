-- Raw rows, rows after the feed A mark, and the resulting load decision.
WITH mark AS (SELECT coalesce(max(horodatage_lecture), timezone('America/Montreal', TIMESTAMP '2021-01-01 00:00:00')) AS m
              FROM plate_reads WHERE techno = 'feed_a'),
     c AS (SELECT count(*) AS raw_rows,
                  count(*) FILTER (WHERE timezone('UTC', "TimestampUtc") > (SELECT m FROM mark)) AS new_rows
           FROM feed_a_raw)
SELECT raw_rows, new_rows,
       CASE WHEN raw_rows = 0 THEN 'no input' WHEN new_rows = 0 THEN 'nothing new' ELSE 'load' END AS status
FROM c
