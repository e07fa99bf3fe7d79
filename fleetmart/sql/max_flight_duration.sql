-- Rule BR14: scheduled to last more than 24 hours.
SELECT * FROM flights WHERE scheduledarrival - scheduleddeparture > INTERVAL 24 HOUR
