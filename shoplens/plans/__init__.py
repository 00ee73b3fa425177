"""Query plans over a data folder and the report-writing jobs."""
