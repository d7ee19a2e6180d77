WITH words AS (
    SELECT line_id, arrived_at, word
    FROM (SELECT line_id, arrived_at, unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS word
          FROM text_lines WHERE value IS NOT NULL)
    WHERE word <> ''
)
SELECT date_trunc('hour', timezone('UTC', arrived_at)) AT TIME ZONE 'UTC' AS window_start, word, count(*) AS count
FROM words GROUP BY 1, 2
