WITH e AS (SELECT DISTINCT ON (entry_id) * FROM scoring_input),
r AS (
  SELECT entry_id,
    CASE WHEN NOT coalesce(regexp_full_match(logged_at, '(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
                   AND TRY_CAST('2024-' || substr(logged_at, 1, 5) AS DATE) IS NOT NULL, false) THEN 'bad_logged_at'
         WHEN tag IS NULL OR trim(tag, ' ') = '' THEN 'missing_tag'
         WHEN message IS NULL OR trim(message, ' ') = '' THEN 'missing_message' END AS reason
  FROM e)
SELECT entry_id, reason IS NULL AS is_valid, reason FROM r
