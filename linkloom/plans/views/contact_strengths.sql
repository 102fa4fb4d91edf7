SELECT least(c.src, c.dst) AS src, greatest(c.src, c.dst) AS dst, sum(interactions)::BIGINT AS weight
FROM stored_contacts c
WHERE c.src <> c.dst AND interactions > 0
GROUP BY 1, 2
