"""Restartable batch jobs that read from input locations and write output tables."""
