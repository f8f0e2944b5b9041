"""DataFrame -> DataFrame steps: cleaning, zone lookup, spatial joins and reports."""
