"""Complete batch jobs.

A job takes a session and a data folder and returns its result. One that writes also takes an ``output_dir``; see
:class:`setwright.storage.workspace.Workspace`. Beside each module, a ``*_sql`` module states the same results in
plain DuckDB SQL, and the tests compare the two.
"""
