"""The jobs. Each takes a session and the folder of an extract, and returns its report as a frame.

A job that writes takes ``output``. Without it, the run is a rehearsal in a new folder inside the
session's shared folder. Each ``<module>_sql`` states in DuckDB SQL what the jobs of ``<module>``
return; the tests hold the jobs to it.
"""
