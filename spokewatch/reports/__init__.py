"""Reports on theft times, locations, bike attributes and recoveries.

Every report takes the reporting table as a DataFrame. Unless a report states otherwise, rows are
not deduplicated and strings are compared exactly. Top-N reports break ties by ascending key, so
results are deterministic.
"""
