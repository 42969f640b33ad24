"""Email reporting: case system tasks, service levels and workload."""
