SELECT * FROM $neighbours
