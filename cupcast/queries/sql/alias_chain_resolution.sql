WITH RECURSIVE renames AS (FROM country_name_map WHERE raw_name != canonical_name),
walks AS (
    SELECT raw_name, raw_name AS reached, [raw_name] AS path FROM country_name_map
    UNION ALL
    SELECT w.raw_name, r.canonical_name, list_append(path, r.canonical_name)
    FROM walks w JOIN renames r ON r.raw_name = reached
    WHERE NOT list_contains(path, r.canonical_name)
),
ends AS (
    SELECT raw_name, reached AS final_name, (len(path) - 1)::int AS hops
    FROM walks WHERE reached NOT IN (SELECT raw_name FROM renames)
)
SELECT raw_name, final_name, hops,
       CASE WHEN hops = 0 THEN 'identity' WHEN hops = 1 THEN 'direct' WHEN hops > 1 THEN 'chain'
            ELSE 'cycle' END AS status
FROM country_name_map LEFT JOIN ends USING (raw_name)
