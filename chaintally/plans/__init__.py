"""Named jobs and reports that run against a data directory.

Each plan takes ``(spark, data_dir)``, reads the tables it needs and returns a DataFrame with exact
amounts as integer strings. Plans that write tables also take a ``target`` directory, which
defaults to scratch storage that lasts for the lifetime of the application.

``sql/`` contains DuckDB SQL reference implementations of most plans, which tests compare against.
"""
