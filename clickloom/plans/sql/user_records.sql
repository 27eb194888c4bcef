SELECT row_id,
       fields[list_position(headers, 'UserID')] AS user_id,
       fields[list_position(headers, 'Age')] AS age,
       fields[list_position(headers, 'Gender')] AS gender,
       fields[list_position(headers, 'Location')] AS user_location,
       fields[list_position(headers, 'Interests')] AS interests,
       fields[list_position(headers, 'SignupDate')] AS signup_date
FROM ${csv_records}
WHERE file_name = 'users.csv'
