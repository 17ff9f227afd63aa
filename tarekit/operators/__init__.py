"""DataFrame operators of the warehouse, shared by batch and streaming jobs."""
