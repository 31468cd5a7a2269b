"""Structured Streaming front ends: the order feed read as a stream of loads,
applied to stored tables batch by batch with ``foreachBatch``.

Every sink is keyed: a micro-batch that is replayed after a failure changes
nothing, and the stream's checkpoint (under the shared checkpoint folder)
records which loads were taken, so a restarted stream neither loses nor
repeats loads.  There is no lateness cut-off: a late order still updates its
day or hour.
"""
