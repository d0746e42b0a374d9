SELECT * FROM logged_flights
