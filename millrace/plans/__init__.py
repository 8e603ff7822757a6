"""Jobs, organised as one package per domain.

Every package has the same layout: ``schema`` describes the data, the job modules contain the entry
points that take paths, ``queries`` runs jobs and reports against a directory of stored tables, and
``expected_sql`` defines the expected results in DuckDB SQL for the tests.
"""
