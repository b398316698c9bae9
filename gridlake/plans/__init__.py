"""Batch pipeline steps for the bronze, silver and gold layers, and the jobs composed from them."""
