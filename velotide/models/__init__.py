"""Models: demand forecast forest, isolation forest, station clustering, and
the versioned model store."""
