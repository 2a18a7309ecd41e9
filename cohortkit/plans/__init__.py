"""The batch jobs. Each takes a session and the folder of its input tables, and returns a DataFrame.

Jobs that store tables also take ``output_dir``. A module's ``__all__`` lists its jobs. The ``*_sql`` module beside it
states their results independently in DuckDB SQL, and the tests compare the two.
"""
