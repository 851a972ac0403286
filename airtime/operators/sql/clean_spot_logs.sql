SELECT * FROM spots
