"""Named jobs: each reads the retail tables under a data-set folder and returns a DataFrame."""
