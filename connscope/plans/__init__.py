"""Jobs: the pipeline, the dashboard and the saved reports, each a Spark plan over the
landing folder or the cleaned table."""
