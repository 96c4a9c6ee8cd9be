"""Readers and writers: table folders, feed pages, CSV, GeoJSON, workbooks."""
