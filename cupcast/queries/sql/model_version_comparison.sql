WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY champion DESC) AS place FROM chances
)
SELECT country_name, o.champion AS old_probability, n.champion AS new_probability,
       o.place AS old_rank, n.place AS new_rank, o.place - n.place AS places_gained
FROM (FROM ranked WHERE model_version = 'form_v1') o
FULL JOIN (FROM ranked WHERE model_version = 'form_v2') n USING (country_name)
