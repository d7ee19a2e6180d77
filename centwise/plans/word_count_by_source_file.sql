SELECT source_file, word, count(*) AS count
FROM (SELECT source_file, unnest(string_split(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS word
      FROM delivered_lines WHERE value IS NOT NULL)
WHERE word <> ''
GROUP BY source_file, word
