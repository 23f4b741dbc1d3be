"""I/O for input tables, the landing zone, the warehouse, exports and scratch space."""
