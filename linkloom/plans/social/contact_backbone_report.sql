-- uses: stored_contacts, contact_strengths AS edges, components
-- Prim's method: each component grows from its least person by the first pair that leaves what it has reached.
WITH RECURSIVE pairs AS (
    SELECT src, dst, weight, component, row_number() OVER (ORDER BY weight DESC, src, dst) AS place
    FROM edges JOIN components ON src = node
),
grown(component, reached, place) AS (
    SELECT DISTINCT component, [component], NULL::BIGINT FROM components
    UNION ALL
    SELECT component,
           list_append(any_value(reached), arg_min(if(list_contains(reached, src), dst, src), pairs.place)),
           min(pairs.place)
    FROM grown JOIN pairs USING (component)
    WHERE list_contains(reached, src) <> list_contains(reached, dst)
    GROUP BY component
)
SELECT src AS person_a, dst AS person_b, weight AS strength, component FROM pairs WHERE place IN (SELECT place FROM grown)
