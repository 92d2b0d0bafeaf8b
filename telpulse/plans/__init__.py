"""Jobs of the analytics engine, one function per published result.

Each public job takes ``(spark, root)`` where ``root`` is the folder holding
the warehouse tables, and returns a lazy DataFrame.  The DataFrame-level
building blocks each job composes are exposed beside it.
"""
