-- uses: baseline
SELECT level, predicted_level, count(*) AS count FROM baseline GROUP BY ALL
