-- uses: cup_listings
SELECT event_id,
    nullif(venue ->> '$.fullName', '') AS stadium,
    nullif(venue ->> '$.address.city', '') AS city,
    nullif(venue ->> '$.address.country', '') AS country,
    CASE WHEN json_type(game, '$.attendance') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(game ->> '$.attendance' AS BIGINT) END AS attendance,
    nullif(game ->> '$.series.title', '') AS round_title,
    nullif(game ->> '$.leg.displayValue', '') AS leg,
    nullif(event ->> '$.season.displayName', '') AS season_name,
    nullif(home ->> '$.form', '') AS home_form,
    nullif(away ->> '$.form', '') AS away_form
FROM (SELECT *, coalesce(game ->> '$.venue', event ->> '$.venue') AS venue FROM cup_listings)
WHERE fate = 'kept'
