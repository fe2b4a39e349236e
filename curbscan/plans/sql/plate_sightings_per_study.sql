-- Per request and plate: reads, days, first/last sighting, infractions, vehicles.
WITH rd AS (@request_dates)
SELECT rd.id_projet, rd.no_demande, r.plaque, count(*) AS reads, count(DISTINCT r.date_lecture) AS days,
       timezone('UTC', min(r.horodatage_lecture)) AS first_seen, timezone('UTC', max(r.horodatage_lecture)) AS last_seen,
       count(*) FILTER (WHERE r.ind_infraction = 1) AS infraction_reads,
       count(DISTINCT r.sk_d_vehicule) AS vehicles
FROM plate_reads r JOIN rd USING (date_lecture)
GROUP BY rd.id_projet, rd.no_demande, r.plaque
