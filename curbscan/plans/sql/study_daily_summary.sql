-- Per request and local date: reads, plates, vehicles, plates new to the request.
WITH rd AS (@request_dates),
     rr AS (SELECT rd.id_projet, rd.no_demande, r.* FROM plate_reads r JOIN rd USING (date_lecture)),
     firsts AS (SELECT id_projet, no_demande, plaque, min(date_lecture) AS d FROM rr GROUP BY ALL)
SELECT id_projet, no_demande, date_lecture, count(*) AS reads, count(DISTINCT plaque) AS plates,
       count(DISTINCT sk_d_vehicule) AS vehicles,
       (SELECT count(*) FROM firsts f WHERE f.id_projet = rr.id_projet AND f.no_demande = rr.no_demande
                                        AND f.d = rr.date_lecture) AS new_plates
FROM rr GROUP BY id_projet, no_demande, date_lecture
