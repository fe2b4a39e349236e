-- Per feed A file: size, time span, and whether the first-row rule skips it.
WITH mark AS (SELECT coalesce(max(horodatage_lecture), timezone('America/Montreal', TIMESTAMP '2021-01-01 00:00:00')) AS m
              FROM plate_reads WHERE techno = 'feed_a')
SELECT src_file, count(*) AS rows, arg_min_null("TimestampLocal", src_line) AS first_local,
       min("TimestampUtc") AS min_utc, max("TimestampUtc") AS max_utc,
       timezone('America/Montreal', (SELECT m FROM mark)) AS mark_local,
       coalesce(arg_min_null("TimestampLocal", src_line) < timezone('America/Montreal', (SELECT m FROM mark)), false) AS skipped,
       count(*) FILTER (WHERE timezone('UTC', "TimestampUtc") > (SELECT m FROM mark)) AS new_rows
FROM feed_a_raw GROUP BY src_file
