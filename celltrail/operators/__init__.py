"""DataFrame -> DataFrame operators of the mobility jobs."""
