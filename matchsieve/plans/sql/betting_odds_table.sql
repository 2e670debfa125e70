-- uses: accepted_matches
WITH prices AS (
    SELECT match_id, price,
        regexp_extract(name, '^(bb_max|bb_avg|[a-z0-9]+)_(.*)$', 1) AS bookmaker,
        regexp_extract(name, '^(bb_max|bb_avg|[a-z0-9]+)_(.*)$', 2) AS bet
    FROM (
        UNPIVOT (
            SELECT row_id AS match_id, COLUMNS('_(home|draw|away|over25|under25)$')
            FROM league_matches
            WHERE row_id IN (SELECT match_id FROM accepted_matches)
        ) ON COLUMNS(* EXCLUDE (match_id)) INTO NAME name VALUE price
    )
    WHERE isfinite(price)
), quotes AS (
    SELECT match_id, bookmaker,
        map(list(bet), list(price)) AS stored, map(list(bet), list(greatest(price, 0))) AS clipped
    FROM prices
    GROUP BY match_id, bookmaker
)
SELECT match_id, bookmaker,
    clipped['home'] AS home_win_odds, clipped['draw'] AS draw_odds, clipped['away'] AS away_win_odds,
    stored['over25'] AS over25_odds, stored['under25'] AS under25_odds,
    clipped['close_home'] AS home_win_close,
    clipped['close_draw'] AS draw_close,
    clipped['close_away'] AS away_win_close,
    (stored['close_home'] - stored['home']) / nullif(stored['home'], 0) AS odds_movement_home,
    (stored['close_draw'] - stored['draw']) / nullif(stored['draw'], 0) AS odds_movement_draw,
    (stored['close_away'] - stored['away']) / nullif(stored['away'], 0) AS odds_movement_away
FROM quotes
