-- Feed A rows delivered in a file dated after the read's local date.
SELECT src_file, src_line, file_date, read_date, CAST(file_date - read_date AS INTEGER) AS days_late
FROM (SELECT src_file, src_line, TRY_CAST(substr(src_file, 1, 10) AS DATE) AS file_date,
             CAST(timezone('America/Montreal', timezone('UTC', "TimestampUtc")) AS DATE) AS read_date
      FROM feed_a_raw WHERE "TimestampUtc" IS NOT NULL) t
WHERE read_date < file_date
