"""Jobs. Each reads from paths, writes versioned outputs into a folder, and returns its main result."""
