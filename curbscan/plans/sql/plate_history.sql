-- Lifetime sightings per plate (sentinel excluded).
SELECT plaque, count(*) AS reads, count(DISTINCT date_lecture) AS days,
       count(DISTINCT sk_d_vehicule) AS vehicles,
       timezone('UTC', min(horodatage_lecture)) AS first_seen, timezone('UTC', max(horodatage_lecture)) AS last_seen,
       coalesce(list_sort(list_distinct(list(province_plaque) FILTER (WHERE province_plaque IS NOT NULL))), []) AS provinces
FROM plate_reads WHERE plaque <> 'NULL' GROUP BY plaque
