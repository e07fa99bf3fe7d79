-- Rule BR13: scheduled arrival at or before departure.
SELECT * FROM flights WHERE scheduledarrival <= scheduleddeparture
