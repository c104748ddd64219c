"""DataFrame-to-DataFrame operators of the cleaning pipeline and the reports."""
