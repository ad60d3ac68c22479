"""Each job as a function of ``(spark, sf_dir)``, where ``sf_dir`` holds the Parquet input tables.

Recorded page fetches and weather responses in that folder replace network calls, and job output
is written to a new scratch folder. The ``*_sql`` modules define the equivalent DuckDB SQL queries
used by the tests.
"""
