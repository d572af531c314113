"""Batch jobs that move games through the bronze, staging, silver and gold layers."""
