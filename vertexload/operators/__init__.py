"""DataFrame-to-DataFrame building blocks. None of them triggers a job."""
