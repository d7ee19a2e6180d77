WITH lines AS (
    SELECT list_filter(string_split(lower(regexp_replace(value, '[^a-zA-Z0-9 ]', '', 'g')), ' '), lambda w: w <> '') AS words FROM text_lines
), pairs AS (
    SELECT first_word, second_word, count(*) AS count
    FROM (SELECT unnest(words[:-2]) AS first_word, unnest(words[2:]) AS second_word FROM lines WHERE len(words) > 1)
    GROUP BY ALL
)
SELECT first_word, second_word, count,
       count::DOUBLE * sum(count) OVER ()
       / (sum(count) OVER (PARTITION BY first_word)::DOUBLE * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM pairs
