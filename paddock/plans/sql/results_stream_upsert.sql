SELECT result_id, race_id, driver_id, constructor_id, grid, position, position_text, position_order, points, laps,
       time, milliseconds, status_id
FROM clean_results
