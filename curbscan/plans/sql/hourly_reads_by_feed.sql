-- Reads, infractions and distinct vehicles per feed, stored local date and hour.
SELECT techno, date_lecture, heure_lecture, count(*) AS reads,
       count(*) FILTER (WHERE ind_infraction = 1) AS infractions,
       count(DISTINCT sk_d_vehicule) AS vehicles
FROM plate_reads GROUP BY techno, date_lecture, heure_lecture
