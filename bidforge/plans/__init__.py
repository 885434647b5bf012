"""End-to-end plans: the marketplace build, training runs, snapshots and the registered jobs."""
