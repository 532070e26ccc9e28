"""Reports on usage, weather, station stress and e-bikes."""
