"""Column expressions shared by the operators: parsing, identity, tags, funnel rules.

Everything here builds ``pyspark.sql.Column`` objects from built-in functions,
so the expressions run inside whole-stage code generation.
"""
