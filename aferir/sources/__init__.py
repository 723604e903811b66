"""Reading survey data: published ZIP archives, manifests, ingest and typing."""
