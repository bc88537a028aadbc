SELECT * FROM predictions WHERE label IN (0, 1) AND prediction IN (0, 1)
