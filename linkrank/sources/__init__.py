"""Table loaders, text scans and text sinks."""
