"""Restartable jobs that run operators and write results, reports and logs to a directory."""
