"""Jobs over stored tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns its result as a DataFrame.  Jobs whose work
includes writing (messages, serving tables, points) write into a fresh
folder under the session's shared checkpoint folder and return what they
wrote.
"""
