"""Geospatial analysis of pickups and dropoffs: zones, zone flows, hotspots and taxi stands."""
