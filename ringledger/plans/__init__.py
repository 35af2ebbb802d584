"""Predefined queries over a directory of tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Functions that run a job
write to a new directory in the shared workspace and return the job's output. The ``*_sql`` modules
contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
