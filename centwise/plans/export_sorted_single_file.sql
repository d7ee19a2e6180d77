SELECT row_number() OVER (ORDER BY num_users DESC, language ASC) AS position, language, num_users FROM languages
