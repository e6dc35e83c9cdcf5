-- Meter readings rewritten with decimal meters and a new nullable link column.
SELECT reading_number, recorded_time, CAST(electricity_units AS DECIMAL(19,4)) AS electricity_units,
       CAST(water_units AS DECIMAL(19,4)) AS water_units, employee_num, branch_number, room_number, received_time,
       CAST(NULL AS BIGINT) AS utility_cost_number
FROM meter_readings
