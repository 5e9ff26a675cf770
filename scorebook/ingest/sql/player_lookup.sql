-- Every name in the live feed with its identifier, or else the nearest known name.
WITH names AS (
    SELECT name, count(*) AS mentions
    FROM (SELECT unnest([batter, bowler, non_striker]) AS name FROM (SELECT DISTINCT * FROM ball_feed))
    WHERE name IS NOT NULL
    GROUP BY name
), folded AS (
    SELECT name, string_split(trim(lower(nfc_normalize(name)), ' '), '') AS letters
    FROM (SELECT name FROM names UNION SELECT name FROM players)
), alphabet AS (
    SELECT list(DISTINCT letter) AS known FROM (SELECT unnest(letters) AS letter FROM folded)
), recoded AS (
    -- DuckDB counts edits in bytes, so each code point is given a single byte.
    SELECT name, array_to_string(
        [chr(list_position(known, letter)) FOR letter IN letters IF letter <> ''], ''
    ) AS spelling
    FROM folded, alphabet
), nearest AS (
    SELECT miss.name, player.name AS suggestion,
           levenshtein(miss.spelling, player.spelling)::INT AS distance
    FROM (SELECT * FROM recoded ANTI JOIN players USING (name)) AS miss
    JOIN (SELECT * FROM recoded SEMI JOIN players USING (name)) AS player
        ON levenshtein(miss.spelling, player.spelling) <= 2
    QUALIFY row_number() OVER (PARTITION BY miss.name ORDER BY distance, suggestion) = 1
)
SELECT name, mentions, registry, suggestion, distance
FROM names LEFT JOIN players USING (name) LEFT JOIN nearest USING (name)
