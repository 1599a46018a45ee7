"""Named jobs: each takes a session and the folder holding the input tables and
returns its result as a DataFrame, writing any tables the job keeps under the
shared folder (``spark.checkpoint.dir``)."""
