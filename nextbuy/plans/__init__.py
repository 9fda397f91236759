"""End-to-end jobs that read a data directory, compose operators, write any outputs and return a DataFrame.

Every job takes ``(spark, data_dir)``. Jobs that write outputs also take ``out_dir``, which defaults to a new
directory in the shared scratch space. Each ``*_sql`` module is a plain DuckDB SQL reference implementation of its
sibling module, and the tests compare the jobs' results against it.
"""
