"""DataFrame operators of the seminar process, grouped by subject.

All operators take and return DataFrames, use only built-in expressions and
key their shuffles on ``person_id`` so consecutive joins and aggregates reuse
one partitioning.
"""
