"""Defaults of the reports: the values the original analysis used.

Every pipeline takes these as keyword arguments so that another series can
change them without touching code.
"""

import datetime

# Country text that marks a domestic registration (compared exactly).
HOME_COUNTRY = "United States"

# Viewing and donation charts start at this talk date (inclusive).
METRICS_CUTOFF = datetime.date(2020, 4, 1)

# States left off the county map (full names as in the county code list).
MAP_EXCLUDED_STATES = ("Hawaii", "Alaska", "Puerto Rico")

# Scale limits of the charts: values outside are not drawn.
DONATION_TOTAL_LIMITS = (0, 3000)
DONATION_SPREAD_LIMITS = (0, 1050)
MAP_FILL_LIMITS = (1, 200)

# Platform columns of the viewing sheet, in chart order (rank 1 first).
PLATFORMS = (
    ("Facebook", "facebook_views"),
    ("Youtube", "youtube_views"),
    ("Zoom", "zoom_unique_viewers"),
)

# Grid cell size, in degrees, of the point-in-polygon join.
GRID_CELL_DEGREES = 0.5
