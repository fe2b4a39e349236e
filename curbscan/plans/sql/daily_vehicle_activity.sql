-- Per vehicle and local date: reads, plates (sentinel excluded), infractions, first/last read, zero positions.
SELECT sk_d_vehicule, date_lecture, count(*) AS reads,
       count(DISTINCT CASE WHEN plaque <> 'NULL' THEN plaque END) AS plates,
       count(*) FILTER (WHERE ind_infraction = 1) AS infractions,
       timezone('UTC', min(horodatage_lecture)) AS first_read, timezone('UTC', max(horodatage_lecture)) AS last_read,
       count(*) FILTER (WHERE latitude = 0) AS zero_position
FROM plate_reads GROUP BY sk_d_vehicule, date_lecture
