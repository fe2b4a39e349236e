-- Registry lookup progress per project.
SELECT id_projet, count(*) AS registered, count(DISTINCT plaque) AS plates,
       count(*) FILTER (WHERE rta IS NOT NULL) AS looked_up,
       count(*) FILTER (WHERE plaque_est_valide) AS valid,
       count(*) FILTER (WHERE NOT plaque_est_valide) AS invalid
FROM plate_registry GROUP BY id_projet
