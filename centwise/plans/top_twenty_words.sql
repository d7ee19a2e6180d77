WITH words AS (
    SELECT line_id, arrived_at, word
    FROM (SELECT line_id, arrived_at, unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS word
          FROM text_lines WHERE value IS NOT NULL)
    WHERE word <> ''
),
counts AS (SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 20
