"""Collaborative filtering with ALS: training, scoring, ranking, evaluation and tuning."""
