-- Slots of the fleet: a listed worker in a part of the day with samples.
-- Parts: inventory, usage, fleet
SELECT * FROM slots
