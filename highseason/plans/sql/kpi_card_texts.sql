-- Each figure is given in units of its last shown digit.
WITH cards AS (
    SELECT region_key, unnest(['nights', 'tourists', 'spend', 'spend_per_tourist', 'peak_share']) AS card,
           unnest([nights / 100000, tourists / 100000, cents / 10000000000, cents / nullif(100 * tourists, 0),
                   100 * peak / nullif(nights, 0)]) AS figure,
           unnest([100 * (nights - base_nights) / nullif(base_nights, 0),
                   100 * (tourists - base_tourists) / nullif(base_tourists, 0),
                   100 * (cents - base_cents) / nullif(base_cents, 0),
                   100 * (cents * nullif(base_tourists, 0) - base_cents * tourists) / nullif(base_cents * tourists, 0),
                   100 * foreign_nights / nullif(nights, 0)]) AS note
    FROM {{headline_sums}} WHERE has_nights
), signed AS (
    SELECT *, CASE WHEN figure < 0 THEN '-' ELSE '' END AS minus, round(abs(figure))::BIGINT AS units FROM cards
)
SELECT region_key, card,
       CASE card WHEN 'spend' THEN format('€{}{}.{}bn', minus, units // 10, units % 10)
                 WHEN 'spend_per_tourist' THEN format('€{}{:,}', minus, units)
                 WHEN 'peak_share' THEN format('{}{}%', minus, units)
                 ELSE format('{}{:,}.{}M', minus, units // 10, units % 10) END AS value_text,
       CASE WHEN note < 0 THEN '-' WHEN card = 'peak_share' THEN '' ELSE '+' END || round(abs(note))::BIGINT || '%'
           AS note_text
FROM signed
