"""DataFrame-to-DataFrame building blocks of the therapy and workforce jobs."""
