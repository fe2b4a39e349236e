-- The 100 most-read plates, ties broken by plate text.
SELECT CAST(row_number() OVER (ORDER BY reads DESC, plaque) AS INTEGER) AS rank, plaque, reads, days
FROM (SELECT plaque, count(*) AS reads, count(DISTINCT date_lecture) AS days
      FROM plate_reads WHERE plaque <> 'NULL' GROUP BY plaque) p
ORDER BY reads DESC, plaque LIMIT 100
