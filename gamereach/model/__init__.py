"""The popularity model: feature preparation, forest training and evaluation, and scoring."""
