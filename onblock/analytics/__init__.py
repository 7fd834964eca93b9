"""Reports beyond the Gold tables, on airlines, airports, services, causes and the flight network.

Each report aggregates before applying window functions, so a window partition holds at most one
row per month, year or airline, regardless of the number of input records.
"""
