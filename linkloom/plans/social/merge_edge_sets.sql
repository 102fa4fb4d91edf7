-- uses: friendly, quiet
FROM friendly UNION ALL FROM quiet
