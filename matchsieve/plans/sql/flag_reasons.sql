-- uses: match_flags
SELECT row_id,
    sum(raised)::INT AS total_flags,
    coalesce(list(flag_name ORDER BY flag_no) FILTER (raised = 1), []) AS flag_names,
    coalesce(list(coalesce(caption, flag_name) ORDER BY flag_no) FILTER (raised = 1), []) AS captions,
    coalesce(list(coalesce(explanation, '') ORDER BY flag_no) FILTER (raised = 1), []) AS explanations
FROM match_flags LEFT JOIN display_labels ON label_code = flag_name
GROUP BY row_id
