"""Jobs of the retail and wearable-health pipelines and their queries."""
