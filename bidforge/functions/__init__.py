"""Column expressions shared by the jobs: id lists, calendar parts, bins, countries.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""
