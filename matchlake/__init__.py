"""matchlake: esports match data from raw API snapshots to a star schema, on Spark.

Layers:

* bronze -- raw API responses, one row (or file) per response (``sources``, ``plans.ingest``);
* silver -- current-state tables merged from the newest snapshots (``plans.silver``);
* gold   -- series and play facts plus their dimensions (``plans.gold``).

Reusable DataFrame operators live in ``operators`` and column expressions in ``functions``.
Every job is a lazy DataFrame plan; I/O happens only at the edges.
"""

__all__ = ["config", "schemas"]
