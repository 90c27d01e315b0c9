-- Every stored trips row.
SELECT * FROM trips
