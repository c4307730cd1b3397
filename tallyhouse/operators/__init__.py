"""Batch operators, with one package per business domain.

Each package contains DataFrame transformations, a ``jobs`` module that connects them to tables, and a ``sql``
directory of DuckDB reference queries that define each job's expected result for the tests.
"""
