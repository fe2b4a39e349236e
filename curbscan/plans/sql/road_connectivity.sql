-- Pairs of roads sharing an exact end vertex.
WITH roads AS (SELECT DISTINCT "ID_TRC" AS segment, geometry FROM road_segments WHERE geometry IS NOT NULL AND len(geometry) > 0),
     ends AS (SELECT DISTINCT segment, p.x AS x, p.y AS y
              FROM (SELECT segment, geometry[1] AS p FROM roads UNION ALL SELECT segment, geometry[-1] FROM roads))
SELECT DISTINCT a.segment AS segment_a, b.segment AS segment_b
FROM ends a JOIN ends b ON a.x = b.x AND a.y = b.y AND a.segment < b.segment
