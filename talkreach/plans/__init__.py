"""Report pipelines: pure DataFrame functions plus ``run_*`` jobs.

A ``run_*`` job takes a session and the folder holding the input tables,
builds the plan, performs the job's writes (report tables, CSV, GeoJSON,
quarantine) and returns the result as a DataFrame.
"""
