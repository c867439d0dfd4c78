"""Column-level building blocks: addresses, time, devices, geometry, keys."""
