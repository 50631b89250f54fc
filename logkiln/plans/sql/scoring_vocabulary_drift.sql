-- uses: tokens
WITH known AS (SELECT DISTINCT unnest(tokens) AS word FROM tokens),
e AS (SELECT DISTINCT ON (entry_id) entry_id, message FROM scoring_input WHERE message IS NOT NULL),
w AS (SELECT DISTINCT entry_id, unnest(list_filter(regexp_split_to_array(message,
        '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
        lambda t: regexp_full_match(t, '\pL+'))) AS word FROM e)
SELECT word, count(*) AS entries FROM w WHERE word NOT IN (SELECT word FROM known) GROUP BY word
