"""DataFrame-to-DataFrame building blocks of the word-count jobs."""
