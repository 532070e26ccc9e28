SELECT * FROM spells
