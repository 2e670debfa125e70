-- uses: search_hits
WITH by_column AS (
    SELECT *,
        unnest(['match_date', 'integrity_score', 'home_team', 'away_team', 'score_display',
            'league_name', 'season', 'alert_level']) AS sort_column,
        unnest([epoch(match_date), integrity_score]) AS sort_number,
        unnest([NULL, NULL, home_team, away_team, score_display, league_name, season, alert_level])
            AS sort_text
    FROM search_hits
)
SELECT search_id, sort_column, sort_direction,
    row_number() OVER (
        PARTITION BY search_id, sort_column, sort_direction
        ORDER BY if(sort_direction = 'asc', sort_number, NULL) NULLS LAST,
            if(sort_direction = 'asc', sort_text, NULL) NULLS LAST,
            sort_number DESC NULLS LAST, sort_text DESC NULLS LAST,
            match_date DESC NULLS LAST, output_id
    ) AS place,
    total_hits, output_id, match_date, home_team, away_team, score_display, league_name, season,
    integrity_score, alert_level
FROM (SELECT *, unnest(['asc', 'desc']) AS sort_direction FROM by_column)
QUALIFY (place - 1) // 20 + 1 = greatest(page_no, 1)
