"""Named queries over the log tables.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing runs until the caller asks for rows. Jobs that
write output keep it under the session's checkpoint folder (see
:mod:`logkiln.storage`).
"""
