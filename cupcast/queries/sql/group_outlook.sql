SELECT group_name, count(*) AS members, count(chance) AS scored_members,
       coalesce(sum(chance), 0) AS expected_quarterfinalists,
       first(country_name ORDER BY chance DESC, country_name) FILTER (chance IS NOT NULL)
           AS favourite,
       max(chance) AS favourite_chance
FROM (SELECT DISTINCT group_name, country_name FROM named_field)
LEFT JOIN (
    SELECT country_name, max(quarter_finalist) AS chance
    FROM latest_runs WHERE model_version = 'form_v2' AND year = 2026 GROUP BY ALL
) USING (country_name)
WHERE group_name IS NOT NULL AND country_name IS NOT NULL GROUP BY ALL
