SELECT * FROM eobs
