"""The staging layer: typed, flattened and deduplicated export data."""
