-- Reads and plates per request and plate province.
WITH rd AS (@request_dates)
SELECT rd.id_projet, rd.no_demande, r.province_plaque, count(*) AS reads, count(DISTINCT r.plaque) AS plates
FROM plate_reads r JOIN rd USING (date_lecture)
GROUP BY rd.id_projet, rd.no_demande, r.province_plaque
