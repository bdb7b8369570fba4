-- Demands of the fleet: each process's mean use per worker and part of the day, in slot units.
-- Parts: inventory, usage, fleet
SELECT * FROM demands
