-- uses: match_flags
SELECT flag_name, count(*) FILTER (raised = 1) AS flagged, 100 * avg(raised) AS pct
FROM flag_names LEFT JOIN match_flags USING (flag_name)
GROUP BY flag_name
