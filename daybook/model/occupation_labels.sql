-- The label of each occupation name, whatever the region.
SELECT name, min(label) AS label FROM occupations GROUP BY name
