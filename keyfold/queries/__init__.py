"""Predefined queries that apply the operators to the tables in `keyfold.sources.tables`.

Each query takes a SparkSession and a data directory. If it can be expressed in SQL, a constant named after it holds
the equivalent DuckDB statement, and the tests compare the two results.
"""
