"""DataFrame-to-DataFrame steps.  None of them brings event rows to the Spark driver."""
