"""Jobs wiring sources to operators to sinks, and their runs over table folders.

Functions named ``*_from_tables`` take a session and a folder holding the
tables as ``<name>.parquet`` and return the job's result as a DataFrame.
Jobs that write (layers, snapshots, archives) write under a new folder in
the session's checkpoint root and return what they wrote, read back.
"""
