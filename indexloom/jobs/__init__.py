"""Batch jobs that read landed or stored tables and write to a warehouse.

Every write is keyed and atomic, so all jobs are idempotent and safe to restart.
"""
