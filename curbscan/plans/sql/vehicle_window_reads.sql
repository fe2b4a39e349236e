-- Reads of each swapped-camera vehicle strictly inside its local-time window.
WITH w AS (SELECT DISTINCT sk_d_vehicule, swap_after, swap_before FROM side_swaps)
SELECT r.sk_f_lect, r.sk_d_vehicule, w.swap_after, timezone('America/Montreal', r.horodatage_lecture) AS local_time
FROM plate_reads r JOIN w ON r.sk_d_vehicule = w.sk_d_vehicule
WHERE timezone('America/Montreal', r.horodatage_lecture) > w.swap_after
  AND timezone('America/Montreal', r.horodatage_lecture) < w.swap_before
