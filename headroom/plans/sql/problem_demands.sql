-- One demand per process; a computer id naming no computer of the problem means unplaced.
-- Parts: problems
SELECT * FROM demands
