"""What every job needs from the cluster: a session, files, scratch space and concurrency."""
