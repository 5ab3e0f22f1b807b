"""Input readers and raw-file loaders."""
