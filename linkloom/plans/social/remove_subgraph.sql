-- uses: friendly, quiet
FROM friendly EXCEPT ALL FROM quiet
