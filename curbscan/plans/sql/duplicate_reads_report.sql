-- Groups of reads repeated under different ids.
SELECT min(sk_f_lect) AS first_id, sk_d_vehicule, timezone('UTC', horodatage_lecture) AS horodatage_lecture, plaque, count(*) AS copies,
       list_sort(list(sk_f_lect)) AS ids
FROM plate_reads
GROUP BY sk_d_vehicule, no_techno, horodatage_lecture, date_lecture, heure_lecture, latitude, longitude,
         geom_point, plaque, techno, no_place_derivee, no_troncon_derive, ind_infraction, cote_lecture,
         province_plaque
HAVING count(*) >= 2
