-- Plates of each request that its project has not registered.
WITH rd AS (@request_dates),
     seen AS (SELECT DISTINCT rd.id_projet, rd.no_demande, r.plaque FROM plate_reads r JOIN rd USING (date_lecture))
SELECT s.id_projet, s.no_demande, s.plaque FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM plate_registry g WHERE g.id_projet = s.id_projet AND g.plaque = s.plaque)
