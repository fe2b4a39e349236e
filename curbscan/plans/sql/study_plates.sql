-- Distinct plates seen in each study request's date ranges.
WITH rd AS (@request_dates)
SELECT DISTINCT rd.id_projet, rd.no_demande, r.plaque
FROM plate_reads r JOIN rd USING (date_lecture)
