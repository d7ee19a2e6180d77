WITH current AS (
    SELECT value FROM (SELECT *, max(delivered_on) OVER (PARTITION BY source_file) AS latest FROM delivered_lines)
    WHERE delivered_on = latest
)
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS word FROM current)
WHERE word <> ''
GROUP BY word
ORDER BY count DESC, word
