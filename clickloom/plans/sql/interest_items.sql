SELECT row_id, user_id, unnest(items) AS interest FROM ${typed_users}
