"""Reading Bronze feeds, landing files and writing the layer tables."""
