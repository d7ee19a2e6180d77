WITH words AS (
    SELECT line_id, arrived_at, word
    FROM (SELECT line_id, arrived_at, unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS word
          FROM text_lines WHERE value IS NOT NULL)
    WHERE word <> ''
)
SELECT line_id, word, count(*) AS occurrences FROM words GROUP BY line_id, word
