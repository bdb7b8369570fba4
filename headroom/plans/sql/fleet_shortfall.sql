-- Total capacity against total demand per pool and resource.
-- Parts: problems
SELECT coalesce(c.pool, d.pool) AS pool, coalesce(c.resource, d.resource) AS resource,
       coalesce(c.capacity, 0)::BIGINT AS capacity, coalesce(d.demand, 0)::BIGINT AS demand,
       greatest(coalesce(d.demand, 0) - coalesce(c.capacity, 0), 0)::BIGINT AS shortfall,
       coalesce(c.largest_slot, 0)::BIGINT AS largest_slot, coalesce(d.largest_demand, 0)::BIGINT AS largest_demand
FROM (SELECT pool, r.resource, sum(r.v) AS capacity, max(r.v) AS largest_slot FROM slots,
        LATERAL (SELECT unnest([{'resource': 'cpu', 'v': cpu}, {'resource': 'ram', 'v': ram}, {'resource': 'disk', 'v': disk}]) AS r) GROUP BY ALL) c
FULL JOIN (SELECT pool, r.resource, sum(r.v) AS demand, max(r.v) AS largest_demand FROM demands,
        LATERAL (SELECT unnest([{'resource': 'cpu', 'v': cpu}, {'resource': 'ram', 'v': ram}, {'resource': 'disk', 'v': disk}]) AS r) GROUP BY ALL) d
  ON c.pool = d.pool AND c.resource = d.resource
