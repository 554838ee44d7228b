"""Payment graph analysis, approximate aggregations, sampling and models."""
