"""Wiring inference for low-voltage electricity networks on Spark.

From per-meter, per-phase voltage and current readings the library
correlates the voltages of all meter pairs of an area, repeatedly merges the
best-correlated pair under a synthesized parent whose line resistance and
reactance come from a per-phase least-squares fit, and writes the resulting
edges and per-phase parameters as tables.  Data-quality, profiling, ingest
and streaming jobs prepare and monitor the readings it works on.
"""
