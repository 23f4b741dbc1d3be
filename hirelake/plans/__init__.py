"""Lazy DataFrame definitions of the recruitment warehouse's relations and reports. This package publishes no output."""
