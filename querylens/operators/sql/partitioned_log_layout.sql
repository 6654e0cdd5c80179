-- Every queries row, repeats kept, with its UTC query date.
SELECT *, CAST(timezone('UTC', submitted_at) AS DATE) AS query_date FROM queries
