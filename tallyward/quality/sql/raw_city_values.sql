-- Every spelling of a city.
SELECT city FROM patients GROUP BY city
