"""salesmart: a Spark-native retail sales lakehouse.

Raw landed files become an append-only history (bronze), typed and
deduplicated current-state tables (silver), daily and per-customer
aggregates (gold) and tested marts, with declarative data-quality gates
between the layers.  Every transform is a plain ``DataFrame -> DataFrame``
function; I/O and gates live at the edges in :mod:`salesmart.plans`.
"""

__version__ = "0.1.0"
