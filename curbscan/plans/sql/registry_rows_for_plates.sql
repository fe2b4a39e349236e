-- Registry rows of each request's project restricted to the plates it saw.
WITH rd AS (@request_dates),
     seen AS (SELECT DISTINCT rd.id_projet, rd.no_demande, r.plaque FROM plate_reads r JOIN rd USING (date_lecture))
SELECT s.id_projet, s.no_demande, g.id_plaque AS champ2, g.plaque AS "NO_PLAQ"
FROM seen s JOIN plate_registry g ON g.id_projet = s.id_projet AND g.plaque = s.plaque
