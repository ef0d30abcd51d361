"""The warehouse: staging, history, dimensions, facts, marts, checks, reports and loads."""
