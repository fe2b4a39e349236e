-- Plates of a request seen on two or more local dates.
WITH rd AS (@request_dates)
SELECT rd.id_projet, rd.no_demande, r.plaque, count(DISTINCT r.date_lecture) AS days,
       list_sort(list_distinct(list(r.date_lecture))) AS dates
FROM plate_reads r JOIN rd USING (date_lecture)
WHERE r.plaque <> 'NULL'
GROUP BY rd.id_projet, rd.no_demande, r.plaque HAVING count(DISTINCT r.date_lecture) >= 2
