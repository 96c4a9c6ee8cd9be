"""talkreach: Spark jobs that report on the audience of an online talk series.

The package turns a CRM registration feed, gift exports, a geocoder's results,
ZIP and county lookups and a sheet of viewing figures into report tables:
households by city and county, attendance through the ZIP-to-county crosswalk,
viewing and donation series for charts, and an equal-area county map table.

Layout:

* ``functions`` - column expressions (text cleaning, date parsing, labels).
* ``operators`` - DataFrame -> DataFrame building blocks (latest versions,
  households, lookups, spatial join, projection, graph components).
* ``sources``   - readers and writers (table folders, feed pages, CSV,
  GeoJSON, workbooks, report tables).
* ``plans``     - the report pipelines, each a pure function over DataFrames
  plus a ``run_*`` job that reads a table folder and writes its outputs.
* ``streaming`` - Structured Streaming versions of the feed and gift jobs.
"""

__version__ = "0.1.0"
