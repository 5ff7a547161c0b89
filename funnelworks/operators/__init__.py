"""DataFrame -> DataFrame building blocks of the funnel models."""
