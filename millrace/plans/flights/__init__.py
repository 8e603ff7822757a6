"""Predict at departure whether a flight will arrive late."""
