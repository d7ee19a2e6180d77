SELECT language, num_users FROM languages ORDER BY num_users DESC
