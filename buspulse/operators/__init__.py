"""DataFrame transformations shared by batch reports and streaming jobs."""
