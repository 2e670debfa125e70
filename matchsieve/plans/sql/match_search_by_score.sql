-- uses: search_hits
SELECT search_id,
    row_number() OVER (
        PARTITION BY search_id ORDER BY integrity_score DESC, match_date DESC NULLS LAST, output_id
    ) AS place,
    * EXCLUDE (search_id, page_no, match_date)
FROM search_hits
QUALIFY (place - 1) // 20 + 1 = greatest(page_no, 1)
