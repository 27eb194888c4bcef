SELECT * FROM ${trailing_month}
