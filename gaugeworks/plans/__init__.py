"""Job definitions: each reads an input, applies operators, writes outputs and returns the result.

Every job is called as ``job(spark, source)``, with its settings as keyword arguments. Jobs that
write also take an ``output``; rerunning a job with the same output resumes where it stopped.
The ``*_sql`` modules define the expected results of the corresponding jobs in DuckDB SQL.
"""
