SELECT parking_history.*, car_park_name
FROM parking_history LEFT JOIN car_parks USING (centre_id, car_park)
