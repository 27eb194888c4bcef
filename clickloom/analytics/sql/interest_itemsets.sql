WITH RECURSIVE held AS MATERIALIZED (
    SELECT *, count(DISTINCT user_id) OVER () AS population,
           count(*) OVER (PARTITION BY interest) / population AS own_share
    FROM ${matchable_interests}
), grown AS (
    SELECT user_id, population, [interest] AS items, own_share AS expected FROM held
    UNION ALL
    SELECT user_id, grown.population, list_append(items, interest), expected * own_share
    FROM grown
    JOIN held USING (user_id)
    WHERE interest > items[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY items, interest) >= greatest(grown.population, 300)
)
SELECT array_to_string(items, ',') AS interests, len(items)::INTEGER AS set_size, count(*) AS holders,
       count(*) / any_value(population) / any_value(expected) AS lift
FROM grown
WHERE len(items) > 1
GROUP BY items
