-- uses: kept
SELECT file_id, line_no,
  list_transform(list_filter(regexp_split_to_array(content, '[^\p{L}\p{Nd}_]+'), lambda t: t <> ''), lambda t: lower(t)) AS tokens
FROM kept
