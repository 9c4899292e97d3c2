WITH accounts AS (
    SELECT user_id, city, day, string_split(lower(trim(name, ' ')), '') AS letters
    FROM last_users JOIN moments ON raw = birthdate
    WHERE trim(name, ' ') <> ''
), pairs AS (
    SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, a.letters AS name_a,
        b.letters AS name_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM accounts AS a JOIN accounts AS b USING (city, day)
    WHERE a.user_id < b.user_id
)
-- DuckDB counts edits in bytes, so each code point of a pair is first given a byte of its own.
SELECT user_id_a, user_id_b, levenshtein(
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_a], ''),
    array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name_b], '')
)::INTEGER AS name_distance
FROM pairs WHERE name_distance <= 2
