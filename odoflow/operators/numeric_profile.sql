-- Min, max, mean, sum and null count of the trip measure columns over all stored rows.
SELECT 'mileage' AS column_name, min(mileage) AS min, max(mileage) AS max, avg(mileage) AS mean, sum(mileage) AS sum, count(*) - count(mileage) AS null_count FROM trips
UNION ALL SELECT 'actual_distance', min(actual_distance), max(actual_distance), avg(actual_distance), sum(actual_distance), count(*) - count(actual_distance) FROM trips
UNION ALL SELECT 'planned_distance', min(planned_distance), max(planned_distance), avg(planned_distance), sum(planned_distance), count(*) - count(planned_distance) FROM trips
UNION ALL SELECT 'fuel_used', min(fuel_used), max(fuel_used), avg(fuel_used), sum(fuel_used), count(*) - count(fuel_used) FROM trips
UNION ALL SELECT 'reimbursement', min(reimbursement), max(reimbursement), avg(reimbursement), sum(reimbursement), count(*) - count(reimbursement) FROM trips
