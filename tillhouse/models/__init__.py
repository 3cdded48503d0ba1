"""Predictive models trained on order history, each with a holdout evaluation."""
