-- uses: friendly, quiet
SELECT unnest([src, dst]) AS person_id FROM friendly INTERSECT SELECT unnest([src, dst]) FROM quiet
