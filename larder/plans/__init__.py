"""Composed jobs: forecast runs, replenishment runs, intake and ready-to-run jobs per result."""
