"""headroom: capacity planning for server fleets on Spark.

The library reads performance-counter samples, per-process usage tables,
raw counter-log text, a worker inventory and placement problems, and answers
three questions for a whole fleet at once:

* forecast - will a worker's CPU, RAM or disk use pass its threshold share of
  capacity (``headroom.operators.series``, ``headroom.operators.trends``);
* attribution - in which part of the day is a worker overloaded, and which
  processes drive it (``headroom.operators.attribution``);
* placement - which processes should move to which worker and part of the day
  to relieve overload and lower running cost (``headroom.operators.placement``,
  ``headroom.operators.search``, ``headroom.operators.whatif``).

Every operator is a function from DataFrames to DataFrames; the ``plans``
package wires them into whole jobs that read a folder of parquet tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
