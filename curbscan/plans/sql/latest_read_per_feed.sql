-- High-water mark per feed, with local midnight of 2021-01-01 when a feed has no reads.
WITH feeds AS (SELECT * FROM (VALUES ('feed_a'), ('feed_b')) t(techno)),
     m AS (SELECT techno, max(horodatage_lecture) AS mark FROM plate_reads GROUP BY techno)
SELECT f.techno, timezone('UTC', coalesce(m.mark, timezone('America/Montreal', TIMESTAMP '2021-01-01 00:00:00'))) AS mark,
       timezone('America/Montreal', coalesce(m.mark, timezone('America/Montreal', TIMESTAMP '2021-01-01 00:00:00'))) AS mark_local
FROM feeds f LEFT JOIN m USING (techno)
