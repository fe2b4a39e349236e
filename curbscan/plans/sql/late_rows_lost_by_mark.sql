-- Feed A rows at or before the strict mark that the warehouse does not hold.
WITH mark AS (SELECT coalesce(max(horodatage_lecture), timezone('America/Montreal', TIMESTAMP '2021-01-01 00:00:00')) AS m
              FROM plate_reads WHERE techno = 'feed_a')
SELECT a.src_file, a.src_line, a."PatrollerId", a."TimestampUtc", a."LicensePlate"
FROM feed_a_raw a
WHERE timezone('UTC', a."TimestampUtc") <= (SELECT m FROM mark)
  AND NOT EXISTS (SELECT 1 FROM plate_reads r
                  WHERE r.techno = 'feed_a' AND r.sk_d_vehicule = coalesce(a."PatrollerId", '0')
                    AND r.horodatage_lecture = timezone('UTC', a."TimestampUtc")
                    AND r.plaque = coalesce(left(a."LicensePlate", 15), 'NULL'))
