"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins,
so the rules run inside whole-stage code generation; no Python UDF is used.
"""
