-- The study view of every request.
WITH rd AS (@request_dates)
SELECT rd.id_projet, rd.no_demande, r.sk_f_lect AS id_point, r.sk_d_vehicule AS uuid,
       timezone('UTC', r.horodatage_lecture) AS time, r.latitude AS lat, r.longitude AS lng, r.plaque,
       r.ind_infraction AS is_infraction
FROM plate_reads r JOIN rd USING (date_lecture)
