-- Every stored trips row, with default ids and times filled.
SELECT coalesce(id, 'missing') AS id, user_id, date, start_time, end_time, start_location, end_location, mileage, actual_distance,
       planned_distance, purpose, is_round_trip, notes, status, waypoints, actual_route, planned_route, fuel_used, reimbursement,
       coalesce(created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS created_at, coalesce(updated_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS updated_at
FROM trips
