"""Text preprocessing for LLM training: filter, score, deduplicate, mix, pack and store.

Operators take and return DataFrames. Each reads only the columns listed in its docstring, so extra
input columns never collide with its own. Nothing else in the library imports this package.
"""
