"""Entry points for running every job and report against an archive (see ``sources.archive``).

Each public function takes a Spark session and the archive's folder and returns a DataFrame.
Functions that write use their own scratch lake; the archive is never modified.

Each module has a matching ``<module>_sql.py`` with reference queries in plain DuckDB SQL, which
are not optimised for scale. The tests compare the results of the two.
"""
