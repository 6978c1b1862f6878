"""DataFrame-to-DataFrame building blocks of the discharge jobs."""
