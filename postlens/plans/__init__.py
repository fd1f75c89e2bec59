"""Jobs: each plan function takes ``(spark, folder)`` - a folder holding the landed
and stored tables - and returns the job's result DataFrame. Parameters default
to the values documented on each function and can be overridden by keyword."""
