-- Reads without repeated copies, keeping the smallest id of each group.
SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', horodatage_lecture) AS horodatage_lecture) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sk_d_vehicule, no_techno, horodatage_lecture, date_lecture, heure_lecture, latitude,
                 longitude, geom_point, plaque, techno, no_place_derivee, no_troncon_derive, ind_infraction,
                 cote_lecture, province_plaque
    ORDER BY sk_f_lect) AS rn
  FROM plate_reads) WHERE rn = 1
