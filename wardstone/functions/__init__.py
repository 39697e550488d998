"""Column expressions that run in the JVM and never trigger a shuffle.

Columns are immutable and session-independent, so fixed expressions are built once and cached.
"""
