"""Idempotent writers, so batches and jobs are safe to retry."""
