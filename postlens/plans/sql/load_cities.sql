-- Gazetteer cities of more than 50,000 people.
SELECT city, state_name, lat, lng, population, density FROM us_cities WHERE population > 50000
