-- Study view numbered per request by time, vehicle, id.
WITH rd AS (@request_dates),
     v AS (SELECT rd.id_projet, rd.no_demande, r.sk_f_lect AS id_point, r.sk_d_vehicule AS uuid,
                  timezone('UTC', r.horodatage_lecture) AS time, r.latitude AS lat, r.longitude AS lng, r.plaque,
                  r.ind_infraction AS is_infraction
           FROM plate_reads r JOIN rd USING (date_lecture))
SELECT *, CAST(row_number() OVER (PARTITION BY id_projet, no_demande ORDER BY time, uuid, id_point) AS INTEGER) AS position
FROM v
