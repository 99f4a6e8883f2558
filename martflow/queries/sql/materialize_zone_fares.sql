SELECT pickup_zip, sum(fare_amount) AS total_fare FROM taxi_trips GROUP BY pickup_zip
