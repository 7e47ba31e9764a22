"""Named end-to-end jobs.  Each takes a session and the folder holding the raw tables
and returns the job's result as a DataFrame; jobs with outputs write them below the
session's shared folder (``spark.checkpoint.dir``) unless given a target."""
