"""Jobs over stored layers: storage, refresh, sync."""
