-- The kept lines of all downloads, typed and shaped like the stored history.
-- uses: csv_rows
WITH typed AS (
    SELECT file_id, line_no, written, bare['match_date'] AS day,
        map(map_keys(bare), list_transform(map_values(bare), lambda v:
            CASE WHEN regexp_full_match(v, '[0-9]{1,4}(\.0)?') THEN v::DOUBLE::INT END)) AS counts,
        map(map_keys(bare), list_transform(map_values(bare), lambda v:
            CASE WHEN regexp_full_match(v, '[+-]?[0-9.]*[0-9][0-9.]*')
                THEN try_cast(v AS DOUBLE) END)) AS prices
    FROM csv_rows
    WHERE fate = 'kept'
)
SELECT file_id, line_no, league_code, season, fetched_at,
    row_number() OVER (ORDER BY file_id, line_no) AS row_id,
    rank() OVER (PARTITION BY league_code, season ORDER BY fetched_at DESC, file_id DESC) = 1
        AS is_newest,
    CASE WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN try_strptime(day, '%d/%m/%Y')
         WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
            THEN try_strptime(day[:-3] || '20' || day[-2:], '%d/%m/%Y')
         WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_strptime(day, '%Y-%m-%d') END::DATE AS match_date,
    written['home_team'] AS home_team,
    written['away_team'] AS away_team,
    written['ft_result'] AS ft_result,
    written['ht_result'] AS ht_result,
    counts['home_goals'] AS home_goals,
    counts['away_goals'] AS away_goals,
    counts['ht_home_goals'] AS ht_home_goals,
    counts['ht_away_goals'] AS ht_away_goals,
    counts['home_shots'] AS home_shots,
    counts['away_shots'] AS away_shots,
    counts['home_shots_on_target'] AS home_shots_on_target,
    counts['away_shots_on_target'] AS away_shots_on_target,
    counts['home_corners'] AS home_corners,
    counts['away_corners'] AS away_corners,
    counts['home_fouls'] AS home_fouls,
    counts['away_fouls'] AS away_fouls,
    counts['home_yellow_cards'] AS home_yellow_cards,
    counts['away_yellow_cards'] AS away_yellow_cards,
    counts['home_red_cards'] AS home_red_cards,
    counts['away_red_cards'] AS away_red_cards,
    prices['b365_home'] AS b365_home,
    prices['b365_draw'] AS b365_draw,
    prices['b365_away'] AS b365_away,
    prices['bw_home'] AS bw_home,
    prices['bw_draw'] AS bw_draw,
    prices['bw_away'] AS bw_away,
    prices['iw_home'] AS iw_home,
    prices['iw_draw'] AS iw_draw,
    prices['iw_away'] AS iw_away,
    prices['ps_home'] AS ps_home,
    prices['ps_draw'] AS ps_draw,
    prices['ps_away'] AS ps_away,
    prices['wh_home'] AS wh_home,
    prices['wh_draw'] AS wh_draw,
    prices['wh_away'] AS wh_away,
    prices['vc_home'] AS vc_home,
    prices['vc_draw'] AS vc_draw,
    prices['vc_away'] AS vc_away,
    prices['ps_close_home'] AS ps_close_home,
    prices['ps_close_draw'] AS ps_close_draw,
    prices['ps_close_away'] AS ps_close_away,
    prices['max_home'] AS max_home,
    prices['max_draw'] AS max_draw,
    prices['max_away'] AS max_away,
    prices['avg_home'] AS avg_home,
    prices['avg_draw'] AS avg_draw,
    prices['avg_away'] AS avg_away,
    prices['bb_max_home'] AS bb_max_home,
    prices['bb_max_draw'] AS bb_max_draw,
    prices['bb_max_away'] AS bb_max_away,
    prices['bb_avg_home'] AS bb_avg_home,
    prices['bb_avg_draw'] AS bb_avg_draw,
    prices['bb_avg_away'] AS bb_avg_away
FROM typed JOIN league_files USING (file_id)
