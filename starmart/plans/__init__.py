"""The arrivals model: fact and dimensions, reports, lake jobs and models."""
