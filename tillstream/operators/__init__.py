"""DataFrame-to-DataFrame operators of the pipeline: typing, versions, history, analytics, checks."""
