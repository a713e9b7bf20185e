"""Elastic-net logistic regression: fitting many models in shared scans, tuning and scoring."""
