-- The newest stored row of each feed (ties: highest id).
SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', horodatage_lecture) AS horodatage_lecture) FROM (
  SELECT *, row_number() OVER (PARTITION BY techno ORDER BY horodatage_lecture DESC, sk_f_lect DESC) AS rn
  FROM plate_reads) WHERE rn = 1
