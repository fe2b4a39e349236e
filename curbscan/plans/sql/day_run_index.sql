-- Runs of equal local read dates in feed A delivery order (file, then line).
WITH r AS (SELECT src_file, src_line,
                  CAST(timezone('America/Montreal', timezone('UTC', "TimestampUtc")) AS DATE) AS date_lecture
           FROM feed_a_raw WHERE "TimestampUtc" IS NOT NULL),
     f AS (SELECT *, CASE WHEN lag(date_lecture) OVER w IS NOT DISTINCT FROM date_lecture
                          AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
           FROM r WINDOW w AS (ORDER BY src_file, src_line))
SELECT src_file, src_line, date_lecture,
       CAST(sum(starts) OVER (ORDER BY src_file, src_line ROWS UNBOUNDED PRECEDING) AS INTEGER) AS no_jour_lecture
FROM f
