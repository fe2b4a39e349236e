-- Project and plate pairs registered more than once.
SELECT id_projet, plaque, count(*) AS registrations, list_sort(list(id_plaque)) AS ids
FROM plate_registry GROUP BY id_projet, plaque HAVING count(*) >= 2
