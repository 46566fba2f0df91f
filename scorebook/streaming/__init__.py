"""Streaming jobs that keep written tables current as input files arrive.

Each takes a session and the folder of input tables, works off what has arrived, and returns its
table. Run it again with the same `out_dir` to carry on from its saved progress. Results never
depend on the order or batching of the input, and no row is ignored for being late.
"""
