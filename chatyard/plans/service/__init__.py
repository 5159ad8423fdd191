"""Jobs that report on business hours, reply times and agent workload."""
