"""Jobs: ingest (bronze), silver loads, gold models, analytics and bronze quality.

Each ``run_*`` function takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns the job's result as a DataFrame. Jobs that
write tables write them under the session's checkpoint folder and return what they
read back.
"""
