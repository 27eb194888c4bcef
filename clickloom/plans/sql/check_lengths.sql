SELECT feed, row_id, column_name FROM ${check_column_rules} WHERE fault = 'too_long'
