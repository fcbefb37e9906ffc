"""Results maintained incrementally from the trip stream.

Results are independent of row order and micro-batch boundaries, and late rows are never dropped.
Each `keep_*` function starts a streaming query, which runs until stopped if `every` is set, and
otherwise until all available input is processed. Its companion job runs it on a directory of tables.
"""
