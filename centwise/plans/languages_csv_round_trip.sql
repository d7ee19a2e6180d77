SELECT language, CAST(num_users AS VARCHAR) AS num_users FROM languages
