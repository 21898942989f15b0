"""Geospatial theft analysis: grid cells, hotspots, repeat locations, zones and patrol bases.

Only valid points are used. Out-of-range coordinates and the (0, 0) placeholder are filtered out.
"""
