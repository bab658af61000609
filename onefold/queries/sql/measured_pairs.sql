-- The rows of `text_pairs` with the edit distance between `text_a` and `text_b` in code points.
-- The built-in function counts bytes, so each pair is first respelled in one-byte characters.
WITH letters AS (
    SELECT *, list_distinct(string_split(text_a || text_b, '')) AS alphabet FROM text_pairs
)
SELECT * EXCLUDE (alphabet),
    levenshtein(
        array_to_string(list_transform(string_split(text_a, ''), lambda c: chr(list_position(alphabet, c))), ''),
        array_to_string(list_transform(string_split(text_b, ''), lambda c: chr(list_position(alphabet, c))), '')
    )::INT AS distance
FROM letters
