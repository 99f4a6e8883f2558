SELECT * FROM taxi_trips
