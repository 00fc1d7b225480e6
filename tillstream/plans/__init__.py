"""End-to-end plans over a Bronze folder: the layers, the standard reports and the pipeline jobs."""
