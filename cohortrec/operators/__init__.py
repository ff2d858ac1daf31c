"""DataFrame operators of the job, grouped by stage."""
