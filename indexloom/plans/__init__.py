"""Predefined queries: each takes a session and a directory of landed tables, and returns a DataFrame.

They apply the library's operators and jobs to the standard tables with default parameters.
Queries that write use a scratch warehouse and return the stored data, so the input directory is
never modified. The ``sql`` directory contains the equivalent reference SQL.
"""
