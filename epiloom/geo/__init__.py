"""Municipal boundaries: parsing, adjacency, measurement, dissolving, simplification and spatial statistics."""
