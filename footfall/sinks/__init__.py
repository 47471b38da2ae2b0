"""Output sinks: the event table, CSV reports and shared scratch space."""
