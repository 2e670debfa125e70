-- uses: match_flags
SELECT first.flag_name AS flag_a, second.flag_name AS flag_b, correlation
FROM flag_names first
JOIN flag_names second ON true
LEFT JOIN (
    SELECT a.flag_no AS no_a, b.flag_no AS no_b, corr(a.raised, b.raised) AS correlation
    FROM match_flags a JOIN match_flags b USING (row_id)
    GROUP BY no_a, no_b
    HAVING min(a.raised) < max(a.raised) AND min(b.raised) < max(b.raised)
) ON no_a = first.flag_no AND no_b = second.flag_no
